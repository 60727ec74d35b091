"""Random forest tests. There is no single expected output, so these check properties any good model must satisfy."""

from collections import Counter
from statistics import mean, median

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, stddev_pop

from tests import by_hand
from tests.comparing import collect_rows
from tests.made_up import make_series_df
from tillhouse.forecasting import forest
from tillhouse.forecasting.forest import Forest, ReductionConfig
from tillhouse.forecasting.regressions import build_lag_dataset
from tillhouse.forecasting.scores import error_metrics, held_out
from tillhouse.forecasting.series import LAG_FEATURES
from tillhouse.plans.forecasts import train_forest
from tillhouse.queries import inputs, models, reports
from tillhouse.workspace import stage

WEEKLY_REVENUES = [100, 100, 100, 100, 100, 900, 100]


@pytest.mark.parametrize("query", [models.forest_shuffled, models.forest_chronological])
def test_predictions_cover_every_day_and_beat_median_split_baseline(
    spark, filled_tables, query
):
    rows = query(spark, filled_tables).collect()
    examples = {
        (branch, example.day): example
        for (branch,), series in by_hand.all_series(filled_tables, "branch_id").items()
        for example in by_hand.lag_examples(series)
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, example.target) for key, example in examples.items()
    )

    train_rows = [row for row in rows if row.split == "train"]
    day_counts = Counter(row.branch_id for row in rows)
    assert Counter(row.branch_id for row in train_rows) == Counter(
        {key: n * 4 // 5 for key, n in day_counts.items()}
    )

    revenues = [float(row.revenue) for row in train_rows]
    assert all(min(revenues) <= row.predicted <= max(revenues) for row in rows)
    prediction_by_features = {examples[row[:2]].features: row.predicted for row in rows}
    assert all(
        prediction_by_features[examples[row[:2]].features] == row.predicted
        for row in rows
    )

    lags = [examples[row[:2]].features[2] for row in train_rows]
    median_lag = median(lags)
    means = {
        above: mean(y for y, lag in zip(revenues, lags) if (lag > median_lag) == above)
        for above in (False, True)
    }
    baseline_sse = sum(
        (y - means[lag > median_lag]) ** 2 for y, lag in zip(revenues, lags)
    )
    assert (
        sum((y - row.predicted) ** 2 for y, row in zip(revenues, train_rows))
        <= baseline_sse
    )


def test_predictions_are_independent_of_partitioning(spark, sample_tables, configure):
    expected = sorted(collect_rows(models.forest_shuffled(spark, sample_tables)))
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        sorted(collect_rows(models.forest_shuffled(spark, sample_tables))) == expected
    )


def test_held_out_rows_do_not_leak_into_training(spark):
    df = build_lag_dataset(
        make_series_df(spark, shop=[i * i % 89 for i in range(60)]), ["shop"]
    )
    perturbed_df = df.withColumn(
        "revenue",
        expr("if(split = 'test', revenue + 5000, revenue)").cast("decimal(28,2)"),
    )
    expected, actual = (
        sorted(collect_rows(Forest.train(input_df).scored(df)))
        for input_df in (df, perturbed_df)
    )
    assert expected == actual


def test_learns_synthetic_weekday_effect_and_predicts_held_out_days(spark):
    series_df = make_series_df(
        spark, **{f"shop{i}": WEEKLY_REVENUES * 4 for i in range(6)}
    )
    trained = train_forest(build_lag_dataset(series_df, ["shop"]))
    assert trained.r2 > 0.99 and trained.mae < 10

    ranking = trained.forest.importances(spark).collect()
    assert (ranking[0].feature, ranking[0].importance_rank) == ("day_of_week", 1)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert {row.feature: row.importance for row in ranking}["month"] == 0


@pytest.mark.parametrize(
    "revenue",
    [
        "if(id < 30, 900000, 100) + pmod(xxhash64(id), 50000) / 100",
        "1000 + id div 30 % 40 / 100",
    ],
    ids=["one giant", "all within 40 cents"],
)
def test_distinguishes_many_branches_by_revenue_level(spark, revenue):
    series_df = spark.range(2_000 * 30).selectExpr(
        "id div 30 AS shop",
        "date_add(date '2024-01-01', int(id % 30)) AS full_date",
        f"CAST({revenue} AS decimal(28,2)) AS revenue",
    )
    assert train_forest(build_lag_dataset(series_df, ["shop"])).r2 > 0.99


def test_reduced_training_set_matches_full_training_set_accuracy(spark):
    noise = "pmod(xxhash64(id), 20000) / 100"
    series_df = spark.range(500 * 40).selectExpr(
        "id div 40 AS shop",
        "date_add(date '2024-01-01', int(id % 40)) AS full_date",
        f"CAST(100 + 2 * (id div 40) + if(id % 40 % 7 = 5, 300, 0) + {noise} AS decimal(28,2)) AS revenue",
    )
    df = stage(build_lag_dataset(series_df, ["shop"]))
    train_df = df.filter("split = 'train'")
    assemble = VectorAssembler(
        inputCols=list(LAG_FEATURES), outputCol="features"
    ).transform
    regressor = RandomForestRegressor(
        labelCol="revenue",
        numTrees=50,
        maxDepth=5,
        featureSubsetStrategy="all",
        seed=42,
    )
    reference_df = regressor.fit(assemble(train_df)).transform(assemble(held_out(df)))
    reference_rmse = (
        error_metrics(
            reference_df.selectExpr("revenue AS actual", "prediction AS predicted")
        )
        .first()
        .rmse
    )
    median_split = train_df.groupBy(
        col("revenue_lag_1") > train_df.agg(F.median("revenue_lag_1")).first()[0]
    )
    min_group_rmse = (
        median_split.agg(stddev_pop("revenue").alias("spread"))
        .agg(F.min("spread"))
        .first()[0]
    )

    def compute_rmse(reduction):
        scored_df = Forest.train(df, reduction=reduction).scored(df)
        return dict(
            error_metrics(scored_df, ["split"]).select("split", "rmse").collect()
        )

    default, one_lot, four_bins = map(
        compute_rmse,
        (ReductionConfig(), ReductionConfig(lots=1), ReductionConfig(bins=4)),
    )
    assert train_df.count() > 15_000 and default["train"] < min_group_rmse
    assert (
        default["test"] < 1.03 * reference_rmse
        and one_lot["test"] < 1.05 * reference_rmse < four_bins["test"]
    )


@pytest.mark.parametrize("keys", [(), ("branch_id",)], ids=["chain", "branches"])
def test_every_leaf_has_at_least_five_original_training_rows(
    spark, sample_tables, keys
):
    df = stage(build_lag_dataset(inputs.series(spark, sample_tables, keys), keys))
    trained = Forest.train(df, forest.COMPARISON_MIN_LEAF_ROWS)
    features_df = forest._assemble_features(
        forest._bin_lags(df.filter("split = 'train'"), trained.edges)
    )
    leaf_assignments = (
        trained.model.setLeafCol("leaves")
        .transform(features_df)
        .select("leaves")
        .collect()
    )
    sizes = Counter(
        leaf for (leaves,) in leaf_assignments for leaf in enumerate(leaves.toArray())
    )
    assert (
        min(sizes.values()) >= 5
        and len(sizes) == (trained.model.totalNumNodes + forest.NUM_TREES) / 2 > 250
    )


def test_lagged_revenue_is_most_important_feature(spark, sample_tables):
    features, importances, ranks = zip(
        *collect_rows(models.forest_importance(spark, sample_tables))
    )
    assert (
        features[0] == "revenue_lag_1"
        and set(features) == set(LAG_FEATURES)
        and ranks == (1, 2, 3)
    )
    assert (
        sum(importances) == pytest.approx(1)
        and importances[0] >= importances[1] >= importances[2] >= 0
    )


def test_min_leaf_size_limits_splits(spark):
    def get_prediction_range(revenues, min_leaf_rows):
        trained = train_forest(
            build_lag_dataset(make_series_df(spark, shop=revenues), ["shop"]),
            min_leaf_rows,
        )
        return (
            trained.forest.scored(trained.rows)
            .agg(F.max("predicted") - F.min("predicted"))
            .first()[0]
        )

    one_spike = [*range(20), 1000, *range(20, 40)]
    assert get_prediction_range(one_spike, min_leaf_rows=1) > 400
    assert get_prediction_range(one_spike, min_leaf_rows=5) < 300
    assert get_prediction_range(one_spike[15:28], min_leaf_rows=5) == 0


@pytest.mark.parametrize(
    "revenues", [["0.10"] * 40, [5, 7, 9]], ids=["constant", "one training row"]
)
def test_unsplittable_data_gives_zero_importances_and_constant_prediction(
    spark, revenues
):
    trained = train_forest(
        build_lag_dataset(make_series_df(spark, shop=revenues), ["shop"])
    )
    ranking = collect_rows(trained.forest.importances(spark))
    assert ranking == [("day_of_week", 0, 1), ("month", 0, 2), ("revenue_lag_1", 0, 3)]
    assert {row.predicted for row in trained.forest.scored(trained.rows).collect()} == {
        float(revenues[1])
    }


def test_empty_training_set_produces_no_predictions(spark, empty_tables):
    assert models.forest_chronological(spark, empty_tables).count() == 0
    assert [
        row.importance
        for row in models.forest_importance(spark, empty_tables).collect()
    ] == [0, 0, 0]


def test_report_metrics_and_importances_come_from_same_model(spark, sample_tables):
    report = (
        reports.mart_analytics_run(spark, sample_tables)
        .filter("learned IS NOT NULL")
        .collect()
    )
    metrics = {row.item: row.learned for row in report}
    assert metrics["day_of_week"] + metrics["month"] + metrics[
        "revenue_lag_1"
    ] == pytest.approx(1)
    assert 0 < metrics["r2"] <= 1 and metrics["mae"] > 0

    kpis = dict(reports.chain_kpi_summary(spark, sample_tables).collect())
    assert len(kpis) == 5 and kpis["ML Model R²"] == f"{metrics['r2']:.3f}"
