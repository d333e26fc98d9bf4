"""Readers and writers for the feed, delivered files, published CSVs and Parquet tables."""
