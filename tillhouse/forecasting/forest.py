"""Train a single MLlib random forest on the lag features of all series.

MLlib would cache every training row with its per-tree sample count and scan them once per tree level.
However, rows with the same weekday, month and lag bin are indistinguishable to a tree, and produce the same
splits as a single row labeled with their mean revenue and weighted by their count. The training data is
therefore pre-aggregated into weighted examples, whose number is bounded regardless of input size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log10,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from tillhouse.forecasting.series import LAG_FEATURES, SEED
from tillhouse.functions import money
from tillhouse.operators.frames import fan_out

NUM_TREES = 50
MAX_DEPTH = 5
# Minimum rows per leaf for the forest used in the model comparison.
COMPARISON_MIN_LEAF_ROWS = 5
# Fraction of examples sampled per tree, matching the expected distinct fraction of a bootstrap sample. Sampling is
# without replacement, so the weight of a leaf never exceeds its actual row count.
SUBSAMPLING_RATE = 0.632

_BINNED_FEATURES = ["day_of_week", "month", "lag_bin"]


@dataclass(frozen=True)
class ReductionConfig:
    """Settings for aggregating training rows into weighted examples, independent of input size.

    The lag is discretized into at most ``bins`` bins. Rows with the same weekday, month and bin are hashed into
    ``lots`` buckets, each sampled as one example; more buckets better approximate row-level sampling. MLlib
    samples per partition, so the partition count is fixed at ``partitions``.
    """

    bins: int = 256
    lots: int = 8
    partitions: int = 4


@dataclass(frozen=True)
class Forest:
    """A trained random forest and its lag bin ``edges``. ``model`` is None if there were no training rows.

    Labels are whole cents above the minimum training revenue, ``lowest``. Integer sums do not depend
    on task completion order, and constant revenue produces no splits.
    """

    model: RandomForestRegressionModel | None
    edges: tuple[float, ...] = ()
    lowest: float = 0.0
    highest: float = 0.0

    @classmethod
    def train(
        cls,
        lag_df: DataFrame,
        min_leaf_rows: int = 1,
        seed: int = SEED,
        reduction: ReductionConfig = ReductionConfig(),
    ) -> Forest:
        """Train on the rows whose ``split`` is ``train``. ``lag_df`` is scanned more than once, so stage it first."""
        train_df = lag_df.filter(col("split") == "train")
        row_count, min_revenue, max_revenue, mean_lag = train_df.agg(
            count("*"), F.min("revenue"), F.max("revenue"), money.mean("revenue_lag_1")
        ).first()
        if not row_count:
            return cls(None)

        can_split = row_count >= 2 * min_leaf_rows
        regressor = RandomForestRegressor(
            numTrees=NUM_TREES,
            maxDepth=MAX_DEPTH if can_split else 0,
            maxBins=reduction.bins,
            bootstrap=False,
            subsamplingRate=SUBSAMPLING_RATE if can_split else 1.0,
            weightCol="weight",
            minWeightFractionPerNode=(
                (min_leaf_rows - 0.5) / row_count if can_split else 0.0
            ),
            featureSubsetStrategy="all",
            seed=seed,
        )
        edges = _bin_edges(train_df, row_count, mean_lag, reduction.bins)
        examples = _build_weighted_examples(
            _bin_lags(train_df, edges), min_revenue, reduction
        ).persist()
        try:
            return cls(
                regressor.fit(_assemble_features(examples)),
                edges,
                float(min_revenue),
                float(max_revenue),
            )
        finally:
            examples.unpersist()

    def scored(self, lag_df: DataFrame) -> DataFrame:
        """Add ``actual`` and ``predicted`` revenue columns. The result is empty if no model was trained."""
        actuals = lag_df.withColumn("actual", col("revenue").cast("double"))
        if self.model is None:
            return actuals.filter(lit(False)).withColumn(
                "predicted", lit(None).cast("double")
            )
        predictions = self.model.transform(
            _assemble_features(_bin_lags(actuals, self.edges))
        )
        # The mean of the leaf values is within the training range; the cap only removes rounding error.
        predicted = least(col("prediction") / 100 + self.lowest, lit(self.highest))
        return predictions.select(*actuals.columns, predicted.alias("predicted"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ranked feature importances (share of error reduction); all are zero if no tree splits."""
        importances = (
            [0.0] * len(LAG_FEATURES)
            if self.model is None
            else self.model.featureImportances.toArray()
        )
        ranked = sorted(
            zip(LAG_FEATURES, map(float, importances)),
            key=lambda pair: (-pair[1], pair[0]),
        )
        return spark.range(1, numPartitions=1).select(
            fan_out(
                {"feature": feature, "importance": importance, "importance_rank": rank}
                for rank, (feature, importance) in enumerate(ranked, start=1)
            )
        )


def _bin_edges(
    train_df: DataFrame, row_count: int, mean_lag: float, num_bins: int
) -> tuple[float, ...]:
    """Compute the lag bin edges, which are the candidate split thresholds.

    Binning is half equal-frequency and half equal-width, since equal-frequency alone would put a few outlier
    branches in the same bin as other large ones. Counts are exact because a quantile sketch would vary between runs.
    Each lag is first rounded to three significant digits of its distance from zero or the mean, whichever is nearer.
    That leaves only a few thousand distinct values for the single-partition sort.
    """
    lag = col("revenue_lag_1").cast("double")
    rounding_unit = F.pow(
        10, floor(log10(least(F.abs(lag), F.abs(lag - mean_lag)))) - 2
    )
    lag_counts = train_df.groupBy(
        F.round(coalesce(rint(lag / rounding_unit) * rounding_unit, lag), 2).alias(
            "lag"
        )
    ).count()

    ordered_window = Window.orderBy("lag")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_lag = F.min("lag").over(unbounded_window)
    max_lag = F.max("lag").over(unbounded_window)
    rank_fraction = (F.sum("count").over(ordered_window) - col("count")) / row_count
    range_fraction = try_divide(col("lag") - min_lag, max_lag - min_lag)
    candidate_edges = lag_counts.select(
        floor((rank_fraction + range_fraction) * num_bins / 2).alias("bin"),
        ((F.lag("lag").over(ordered_window) + col("lag")) / 2).alias("edge"),
    )
    return tuple(
        sorted(
            {
                edge
                for _, edge in candidate_edges.filter("bin > 0")
                .groupBy("bin")
                .min("edge")
                .collect()
            }
        )
    )


def _bin_lags(df: DataFrame, edges: tuple[float, ...]) -> DataFrame:
    if not edges:
        return df.withColumn("lag_bin", lit(0.0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf],
        inputCol="revenue_lag_1",
        outputCol="lag_bin",
    )
    # Clear the metadata so that the trees treat the bin as a continuous feature, not a categorical one.
    return bucketizer.transform(df).withMetadata("lag_bin", {})


def _build_weighted_examples(
    binned_df: DataFrame, min_revenue: Decimal, reduction: ReductionConfig
) -> DataFrame:
    """Aggregate rows into weighted examples, partitioned and sorted deterministically.

    MLlib samples by partition and row position, so this gives the same forest on any cluster, even
    when a lost partition is recomputed.
    """
    group_cols = [*_BINNED_FEATURES, "lot"]
    mean_cents = (
        F.sum(col("revenue") - lit(min_revenue)).cast("double") * 100 / count("*")
    )
    examples = (
        binned_df.withColumn("lot", pmod(xxhash64(*binned_df.columns), reduction.lots))
        .groupBy(*group_cols)
        .agg(rint(mean_cents).alias("label"), count("*").alias("weight"))
    )
    return examples.repartition(reduction.partitions, *group_cols).sortWithinPartitions(
        *group_cols
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_BINNED_FEATURES, outputCol="features").transform(
        df
    )
