"""Daily revenue time series, forecasting models and evaluation metrics.

A *series* DataFrame has the columns ``(*keys, full_date, revenue)`` and at most one row per key and
day. Every function takes the key columns as ``keys``, so one job handles all branches or product
lines at once; without keys the DataFrame holds a single chain-wide series.

The length of a series is bounded by the number of days, regardless of invoice volume. That makes it safe
to sort one series in a window or collect it into an array, even for a branch with a third of all sales.
"""
