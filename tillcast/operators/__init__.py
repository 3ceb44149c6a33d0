"""DataFrame transformations. Columns and conditions are passed as Spark SQL strings.

A time series has the time column ``ds`` and is identified by the ``keys`` columns. An aggregated series has at most one
row per day or hour, so its size is bounded by the date range regardless of sales volume. Operators that put a whole
series in one window partition rely on this. Operators for raw rows are documented as such and split large groups.
"""
