"""Build, profile, smooth and split daily series.

Lags, window frames and splits count rows, not days: a day without sales is skipped, not zero-filled.
All windows partition by the series keys alone, so chaining these transformations requires only one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions import money
from tillhouse.functions.dates import calendar_features, weekday_name
from tillhouse.operators.revenue import aggregate_daily_totals

HORIZON = 7
RECENT_ROWS = 7
TEST_SHARE = Decimal("0.2")
SEED = 42
# Relative offset of a forecast's lower and upper bounds. This is a planning margin, not a confidence interval.
FORECAST_BAND_RATIO = Decimal("0.15")
# Smoothing window size for volatility above each threshold. Less volatile series use the default.
SMOOTHING_ROWS_BY_VOLATILITY = {0.25: 14, 0.15: 7}
DEFAULT_SMOOTHING_ROWS = 3
LAG_FEATURES = ("day_of_week", "month", "revenue_lag_1")


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window spanning all rows of a series."""
    return ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def ordered_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date."""
    return Window.partitionBy(*keys).orderBy("full_date")


def series_row_index(keys: Sequence[str]) -> Column:
    """Return each row's zero-based index within its series."""
    return row_number().over(ordered_series_window(keys)) - 1


def length(keys: Sequence[str]) -> Column:
    """Return the row count of each series as a window expression."""
    return count("*").over(series_window(keys))


def daily_series(invoices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue by key and day, ignoring invoices with a null key, date or amount."""
    return aggregate_daily_totals(
        invoices.dropna(subset=[*keys, "total_amount"]), keys
    ).drop("invoices")


def chain_series(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return chain-wide daily revenue, restricted to the dates in ``calendar``."""
    return daily_series(invoices).join(calendar, "full_date", "left_semi")


def latest_rows(series: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Return the last ``rows`` rows of each series."""
    return (
        series.withColumn("age", length(keys) - series_row_index(keys))
        .filter(col("age") <= rows)
        .drop("age")
    )


def with_recent_revenue(
    series: DataFrame, keys: Sequence[str], rows: int = RECENT_ROWS
) -> DataFrame:
    """Add ``recent_revenue``: the revenue for the last ``rows`` rows of each series, and null otherwise."""
    return series.withColumn(
        "recent_revenue",
        when(length(keys) - series_row_index(keys) <= rows, col("revenue")),
    )


def smoothing_rows(volatility: Column) -> Column:
    """Return the smoothing window size for ``volatility``, using the default if it is null."""
    window_sizes = (
        when(volatility > threshold, size)
        for threshold, size in SMOOTHING_ROWS_BY_VOLATILITY.items()
    )
    return coalesce(*window_sizes, lit(DEFAULT_SMOOTHING_ROWS))


def _volatility(window: WindowSpec | None = None) -> Column:
    # Whole cents are exact as doubles, so rounding does not push a series that is exactly on a threshold over it.
    cents = col("revenue") * 100
    aggs = [stddev_samp(cents), F.sum(cents), count(cents)]
    stddev, total, n_rows = (
        aggs if window is None else (agg.over(window) for agg in aggs)
    )
    return try_divide(stddev, try_divide(total.cast("double"), n_rows))


def profile_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each series' date range, mean revenue, last observation, volatility and smoothing window size.

    Volatility is the coefficient of variation: the sample standard deviation divided by the mean.
    """
    profiles = (
        with_recent_revenue(series, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_days"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            max_by("revenue", "full_date").alias("last_revenue"),
            money.mean("revenue").alias("mean_revenue"),
            money.mean("recent_revenue").alias("last7_mean"),
            _volatility().alias("volatility"),
        )
    )
    return profiles.withColumn("smoothing_rows", smoothing_rows(col("volatility")))


def _with_running_revenue(
    series: DataFrame, keys: Sequence[str], *extra_cols: Column
) -> DataFrame:
    cumulative_window = ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.select(
        "*", F.sum("revenue").over(cumulative_window).alias("running"), *extra_cols
    )


def _centered_window_sum(keys: Sequence[str], rows: int) -> Column:
    """Compute an exact centred window sum as a difference of running totals; null if the window is incomplete."""
    total_through_end = lead("running", (rows - 1) // 2).over(
        ordered_series_window(keys)
    )
    total_before_start = lag(col("running") - col("revenue"), rows // 2).over(
        ordered_series_window(keys)
    )
    return total_through_end - total_before_start


def centered_mean(
    series: DataFrame, keys: Sequence[str] = (), rows: int = 7
) -> DataFrame:
    """Add ``revenue_smoothed``, a centred moving average that is null where the window is incomplete.

    An even-sized window includes one more preceding row than following rows.
    """
    smoothed = _centered_window_sum(keys, rows).cast("double") / rows
    return (
        _with_running_revenue(series, keys)
        .withColumn("revenue_smoothed", smoothed)
        .drop("running")
    )


def adaptive_smooth(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Smooth each series with a window sized by its volatility, dropping rows whose window is incomplete."""
    window_size = col("smoothing_rows")
    with_stats = _with_running_revenue(
        series, keys, _volatility(series_window(keys)).alias("volatility")
    )
    with_stats = with_stats.withColumn(
        "smoothing_rows", smoothing_rows(col("volatility"))
    )
    sums = (
        when(window_size == size, _centered_window_sum(keys, size))
        for size in (*SMOOTHING_ROWS_BY_VOLATILITY.values(), DEFAULT_SMOOTHING_ROWS)
    )
    smoothed = with_stats.withColumn(
        "revenue_smoothed", coalesce(*sums).cast("double") / window_size
    )
    return smoothed.dropna(subset=["revenue_smoothed"]).drop("running", "volatility")


def smoothed_as_of_each_day(
    series: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Return the last ``rows`` rows of :func:`adaptive_smooth` for each ``run_date``, using only data up to that date.

    A window's mean does not depend on the run date, so it is computed once, on the window's last row.
    """
    ordered_window = ordered_series_window(keys)
    window_sizes = (*SMOOTHING_ROWS_BY_VOLATILITY.values(), DEFAULT_SMOOTHING_ROWS)

    def build_trailing_mean_struct(size: int) -> Column:
        total = col("running") - lag(col("running") - col("revenue"), size - 1).over(
            ordered_window
        )
        center_date = (
            lag("full_date", (size - 1) // 2).over(ordered_window).alias("full_date")
        )
        return when(
            total.isNotNull(),
            struct(
                center_date, (total.cast("double") / size).alias("revenue_smoothed")
            ),
        )

    cumulative_window, recent_window = (
        ordered_window.rowsBetween(start, Window.currentRow)
        for start in (Window.unboundedPreceding, 1 - rows)
    )
    with_stats = _with_running_revenue(
        series, keys, smoothing_rows(_volatility(cumulative_window)).alias("size")
    )
    with_stats = with_stats.withColumns(
        {f"frame_{size}": build_trailing_mean_struct(size) for size in window_sizes}
    )
    recent_means = coalesce(
        *(
            when(col("size") == size, collect_list(f"frame_{size}").over(recent_window))
            for size in window_sizes
        )
    )
    snapshots = with_stats.select(
        *keys, col("full_date").alias("run_date"), recent_means.alias("seen")
    )
    return snapshots.select(*keys, "run_date", inline("seen"))


def lag_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add weekday, month and the previous row's revenue. Each series' first row has no lag and is dropped."""
    calendar = calendar_features("full_date")
    features = {
        "day_of_week": calendar["day_of_week"],
        "month": calendar["month"],
        "revenue_lag_1": lag("revenue").over(ordered_series_window(keys)),
    }
    return series.withColumns(features).dropna(subset=["revenue_lag_1"])


def training_size(rows: Column, test_share: Decimal = TEST_SHARE) -> Column:
    """Return the number of training rows, using decimal arithmetic because float rounding could lose a row."""
    return floor(rows * lit(1 - Decimal(str(test_share)))).cast("int")


def chronological_split(
    rows: DataFrame, keys: Sequence[str] = (), test_share: Decimal = TEST_SHARE
) -> DataFrame:
    """Add ``split``: ``train`` for the earlier rows of each series and ``test`` for the later rows."""
    is_training = series_row_index(keys) < training_size(length(keys), test_share)
    return rows.withColumn("split", when(is_training, "train").otherwise("test"))


def random_split(
    rows: DataFrame,
    keys: Sequence[str] = (),
    test_share: Decimal = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``n_test`` and ``split``, holding out exactly ``n_test`` pseudo-random rows of each series.

    Rows are ordered by a hash of the seed, keys and date, so the split is deterministic regardless of
    partitioning or task retries.
    """
    hash_window = Window.partitionBy(*keys).orderBy(
        xxhash64(lit(seed), *keys, "full_date"), "full_date"
    )
    n_rows = count("*").over(
        hash_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_test = n_rows - training_size(n_rows, test_share)
    split = when(row_number().over(hash_window) <= n_test, "test").otherwise("train")
    return rows.withColumns({"n_test": n_test, "split": split})


def explode_forecast_dates(origins: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Explode each row into the days after its ``last_date``, adding ``horizon``, ``forecast_date`` and ``weekday``."""
    exploded = origins.withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
    forecast_date = date_add("last_date", "horizon")
    return exploded.withColumns(
        {"forecast_date": forecast_date, "weekday": weekday_name(forecast_date)}
    )


def forecast_total(forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each forecast's ``origin_date`` and ``week_total``, the sum of its already rounded daily predictions."""
    return forecast.groupBy(*keys).agg(
        date_sub(F.min("forecast_date"), 1).alias("origin_date"),
        F.round(F.sum("predicted_revenue"), 2).alias("week_total"),
    )
