"""DataFrame-to-DataFrame transformations.

A ``reports`` argument must have the ``REPORT_SCHEMA`` columns that the transformation uses, with
unknown names as ``''``, as returned by every reader in ``sources``. Reports are pre-aggregated by
day or week before sorting or grouping by area, so the rows per area are bounded by the date range.
"""
