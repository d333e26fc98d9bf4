"""Fitted and iterative models for case time series."""
