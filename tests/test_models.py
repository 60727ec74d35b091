"""Tests that fitted models match exact reference implementations, including singular fits and edge-case series."""

from datetime import timedelta
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import make_series_df
from tillhouse.forecasting import kernels, seasonal, trend
from tillhouse.queries import models

HALF_CENT = 0.005001


def load_branch_series(data_dir):
    return {
        branch: series
        for (branch,), series in by_hand.all_series(data_dir, "branch_id").items()
    }


def test_lag_regression(spark, any_tables):
    expected = []
    for branch, series in load_branch_series(any_tables).items():
        training, held_out = by_hand.split(by_hand.lag_examples(series))
        if training:
            model = by_hand.fit(training)
            scores = model.errors(held_out)
            coefficients = map(float, (model.intercept, *model.slopes))
            expected.append(
                (
                    branch,
                    len(training),
                    len(held_out),
                    *coefficients,
                    scores["mae"],
                    scores["r2"],
                )
            )
    assert_rows_equal(models.lag_regression(spark, any_tables), expected)


def test_pooled_lag_regression(spark, any_tables):
    splits = {
        branch: by_hand.split(by_hand.lag_examples(series))
        for branch, series in load_branch_series(any_tables).items()
    }
    training = [
        example for branch_training, _ in splits.values() for example in branch_training
    ]
    model = by_hand.fit(training) if training else None
    expected = [
        (branch, example.day, example.target, float(model.at(example.features)))
        for branch, (_, held_out) in splits.items()
        for example in held_out
    ]
    assert_rows_equal(models.pooled_lag_regression(spark, any_tables), expected)


def test_recursive_forecast(spark, any_tables):
    expected = []
    for branch, series in load_branch_series(any_tables).items():
        if training := by_hand.split(by_hand.lag_examples(series))[0]:
            forecast = by_hand.recursive_week_forecast(series, by_hand.fit(training))
            expected += [
                (branch, day, f"{day:%A}", float(value)) for day, value in forecast
            ]
    assert_rows_equal(models.recursive_forecast(spark, any_tables), expected, HALF_CENT)


def test_smoothed_trend(spark, any_tables):
    expected = []
    for branch, series in load_branch_series(any_tables).items():
        training, held_out = by_hand.split(by_hand.smoothed_examples(series))
        if training:
            model = by_hand.fit(training)
            mean_revenue = mean(value for _, value in series)
            scores = model.errors(held_out)
            mae_pct = 100 * scores["mae"] / mean_revenue if mean_revenue else None
            expected.append(
                (
                    branch,
                    float(model.slopes[0]),
                    len(held_out),
                    scores["mae"],
                    scores["r2"],
                    mae_pct,
                )
            )
    assert_rows_equal(models.smoothed_trend(spark, any_tables), expected)


def test_trend_coefficients(spark, any_tables):
    features = (
        "trend",
        "trend2",
        "day_of_week",
        "is_weekend",
        "month",
        "week_of_month",
    )
    expected = []
    for branch, series in load_branch_series(any_tables).items():
        if model := by_hand.trend_line(series):
            total = sum(map(abs, model.slopes))
            for feature, slope in zip(features, model.slopes):
                share = float(100 * abs(slope) / total) if total >= 1e-6 else None
                expected.append(
                    (branch, feature, float(slope), float(model.intercept), share)
                )
    assert_rows_equal(models.adaptive_trend_coefficients(spark, any_tables), expected)


def test_trend_scores(spark, any_tables):
    expected = [
        (branch, split, *by_hand.trend_line(series).errors(examples).values())
        for branch, series in load_branch_series(any_tables).items()
        if by_hand.trend_line(series)
        for split, examples in zip(
            ("train", "test"), by_hand.split(by_hand.trend_examples(series))
        )
    ]
    assert_rows_equal(models.adaptive_trend_scores(spark, any_tables), expected)


def test_trend_forecast_by_branch(spark, any_tables):
    expected = [
        (branch, *row)
        for branch, series in load_branch_series(any_tables).items()
        for row in by_hand.trend_week_forecast(series)
    ]
    forecast_df = models.adaptive_forecast_by_branch(spark, any_tables)
    assert_rows_equal(forecast_df, expected, HALF_CENT)
    assert all(
        value == round(value, 2)
        for row in collect_rows(forecast_df)
        for value in row[3:]
    )


def test_chain_trend_forecast(spark, any_tables):
    expected = by_hand.trend_week_forecast(by_hand.chain_revenue_series(any_tables))
    assert_rows_equal(
        models.adaptive_forecast_run(spark, any_tables), expected, HALF_CENT
    )


def test_weekly_forecast_by_branch_and_product(spark, any_tables):
    expected = [
        (*key, forecast[0][0] - timedelta(1), sum(round(row[2], 2) for row in forecast))
        for key, series in by_hand.all_series(
            any_tables, "branch_id", "product_line_id"
        ).items()
        if (forecast := by_hand.trend_week_forecast(series))
    ]
    # A constant forecast can fall on a half-cent boundary, so each of the seven daily values may round either way.
    assert_rows_equal(
        models.weekly_forecast_by_branch_product(spark, any_tables),
        expected,
        14 * HALF_CENT,
    )


def test_walk_forward_errors(spark, any_tables):
    expected = [
        (key, *fold)
        for key, series in load_branch_series(any_tables).items()
        for fold in by_hand.walk_forward(series)
    ]
    assert_rows_equal(models.walk_forward_errors(spark, any_tables), expected)


def test_walk_forward_stability(spark, any_tables):
    product_series = by_hand.all_series(any_tables, "product_line_id")
    expected = [
        (*key, *metrics)
        for key, series in product_series.items()
        if (metrics := by_hand.stability(series))
    ]
    assert_rows_equal(models.walk_forward_stability(spark, any_tables), expected)


def reference_study_metrics(series):
    if not (validation := by_hand.stability(series)):
        return None
    train, test = map(
        by_hand.trend_line(series).errors, by_hand.split(by_hand.trend_examples(series))
    )
    weekly_total = sum(round(row[2], 2) for row in by_hand.trend_week_forecast(series))
    return (
        train["r2"],
        test["r2"],
        test["mae"],
        test["mape"],
        validation[1],
        weekly_total,
    )


def test_trend_study(spark, any_tables):
    metrics = reference_study_metrics(by_hand.chain_revenue_series(any_tables))
    assert_rows_equal(
        models.trend_study_run(spark, any_tables), [metrics] if metrics else []
    )


def test_trend_summary_by_branch(spark, any_tables):
    formats = {
        "R² (training)": "{:z.3f}",
        "R² (test)": "{:z.3f}",
        "MAE (test)": "${:,.0f}",
        "MAPE (test)": "{:.1f}%",
        "Validation error": "${:,.0f}",
        "Forecast for the week": "${:,.0f}",
    }
    expected = [
        (branch, metric, None if value is None else fmt.format(round(value, 9)))
        for branch, series in load_branch_series(any_tables).items()
        for (metric, fmt), value in zip(
            formats.items(), reference_study_metrics(series) or ()
        )
    ]
    assert_rows_equal(models.trend_summary_by_branch(spark, any_tables), expected)


def test_holt_winters_matches_reference_and_minimizes_sse_over_grid(spark, any_tables):
    result_df = models.holt_winters(spark, any_tables)
    best_params = {row[0]: row[3:6] for row in collect_rows(result_df)}
    expected = []
    for branch, series in load_branch_series(any_tables).items():
        n_train = (len(series) - 6) * 4 // 5
        if n_train >= 14:
            values = [float(value) for _, value in series[:n_train]]
            sse, forecasts = by_hand.holt_winters(
                values, len(series) - n_train, *best_params[branch]
            )
            grid = product((0.05, 0.2, 0.5, 0.8), (0, 0.05, 0.2), (0, 0.05, 0.2))
            assert (
                sse
                <= min(by_hand.holt_winters(values, 0, *params)[0] for params in grid)
                * (1 + 1e-9)
                + 1e-9
            )
            expected += [
                (branch, *row, *best_params[branch], value)
                for row, value in zip(series[n_train:], forecasts)
            ]
    assert_rows_equal(result_df, expected)


def test_holt_winters_extrapolates_pure_weekly_seasonality(spark):
    series_df = make_series_df(
        spark, rhythmic=[100, 90, 95, 110, 150, 200, 60] * 6, short=range(23)
    )
    rows = seasonal.holt_winters(series_df, ["shop"]).collect()
    assert {row.shop for row in rows} == {"rhythmic"}
    assert [row.predicted for row in rows] == pytest.approx(
        [float(row.revenue) for row in rows]
    )


def assert_comparison(scores_df, series_by_key):
    """Check model scores against the reference. ``scores_df`` has the key column, then model, n_test, mae and r2."""
    expected_scores, expected_sizes = [], []
    for key, series in series_by_key.items():
        if len(series) >= 24:
            reference = by_hand.deterministic_model_scores(series)
            expected_scores += [
                (key, model, scores["n"], scores["mae"], scores["r2"])
                for model, scores in reference.items()
            ]
            expected_sizes += [
                (key, "random_forest", reference["linear_regression"]["n"]),
                (key, "holt_winters", len(series) - (len(series) - 6) * 4 // 5),
            ]
    lacks_reference = col("model").isin("random_forest", "holt_winters")
    assert_rows_equal(scores_df.filter(~lacks_reference), expected_scores)
    assert_rows_equal(
        scores_df.filter(lacks_reference & (col("mae") >= 0)).drop("mae", "r2"),
        expected_sizes,
    )


def test_model_comparison_and_best_model_by_branch(spark, any_tables):
    scores_df = models.model_comparison_by_branch(spark, any_tables)
    assert_comparison(scores_df.drop("target"), load_branch_series(any_tables))

    best_by_branch = {}
    for row in sorted(
        scores_df.collect(), key=lambda row: (row.mae, row.model), reverse=True
    ):
        assert row.target == ("smoothed" if row.model == "smoothed_trend" else "raw")
        mean_revenue = float(
            mean(value for _, value in load_branch_series(any_tables)[row.branch_id])
        )
        best_by_branch[row.branch_id] = (
            *row[:5],
            mean_revenue,
            100 * row.mae / mean_revenue if mean_revenue else None,
        )
    assert_rows_equal(
        models.best_model_by_branch(spark, any_tables), best_by_branch.values()
    )


def test_model_study(spark, any_tables):
    study_df = models.model_study_run(spark, any_tables)
    assert_comparison(
        study_df.select(lit("chain"), "*").drop("is_best"),
        {"chain": by_hand.chain_revenue_series(any_tables)},
    )
    ranked = sorted(study_df.collect(), key=lambda row: (row.mae, row.model))
    assert [row.is_best for row in ranked] == [rank == 0 for rank in range(len(ranked))]


def test_forecast_is_independent_of_other_series(spark):
    series_df = make_series_df(
        spark, calm=range(500, 540), wild=[i * i % 97 for i in range(60)]
    )
    grouped_forecast_df = trend.forecast(
        trend.fit(series_df.repartition(5), ["shop"]), ["shop"]
    ).filter("shop = 'wild'")
    single_forecast_df = trend.forecast(
        trend.fit(series_df.filter("shop = 'wild'").drop("shop"))
    )
    assert_rows_equal(
        grouped_forecast_df.drop("shop"), collect_rows(single_forecast_df)
    )


def test_large_constant_revenue_has_no_trend(spark):
    fitted = trend.fit(
        make_series_df(spark, chain=["988870000000.07"] * 40).drop("shop")
    )
    assert {row[1:] for row in trend.coefficients(fitted).collect()} == {
        (0.0, 988870000000.07, None)
    }


def test_replay_matches_scheduled_forecast_on_truncated_series(spark, any_tables):
    expected = []
    for (branch,), series in by_hand.all_series(any_tables, "branch_id").items():
        for cutoff, (run_date, _) in enumerate(series, 1):
            actuals = dict(series[cutoff:])
            forecast = (
                by_hand.trend_week_forecast(series[:cutoff])
                if (branch + run_date.day) % 6 == 0
                else []
            )
            if errors := [
                predicted - float(actuals[day])
                for day, _, predicted, *_ in forecast
                if day in actuals
            ]:
                expected.append(
                    (
                        branch,
                        run_date,
                        len(errors),
                        float(np.abs(errors).mean()),
                        float(np.mean(errors)),
                    )
                )
    every_sixth_run = "(branch_id % 6 + day(run_date)) % 6 = 0"
    assert_rows_equal(
        models.scheduled_forecast_replay(spark, any_tables).filter(every_sixth_run),
        expected,
    )


def reference_min_sse(values, alpha, beta, gamma):
    """Return the minimum SSE for these parameters, tracking each state as a linear form in the nine initial values."""
    level, trend, *seasons, constant = np.eye(10)
    errors = []
    for t, value in enumerate(values):
        errors.append(error := value * constant - level - trend - seasons[t % 7])
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasons[t % 7] = seasons[t % 7] + gamma * error
    design = np.array(errors)[:, :9]
    offsets = np.array(errors)[:, 9]
    return (
        (offsets - design @ np.linalg.lstsq(design, offsets, rcond=1e-11)[0]) ** 2
    ).sum()


def test_optimised_holt_winters_satisfies_recurrence_and_minimizes_sse(
    spark, any_tables
):
    rows = (
        models.holt_winters_optimised(spark, any_tables).orderBy("full_date").collect()
    )
    eligible_series = {
        key: days
        for (key,), days in by_hand.all_series(any_tables, "branch_id").items()
        if len(days) >= 24
    }
    assert len(rows) == sum(map(len, eligible_series.values()))
    for branch, series in eligible_series.items():
        branch_rows, n_train = [row for row in rows if row.branch_id == branch], (
            len(series) - 6
        ) * 4 // 5
        assert [row[1:4] for row in branch_rows] == [
            (*day, "train" if n < n_train else "test") for n, day in enumerate(series)
        ]
        alpha, beta, gamma = branch_rows[0][4:7]
        errors = [
            float(row.revenue) - row.predicted if row.split == "train" else 0
            for row in branch_rows
        ]
        for n, (row, error) in enumerate(zip(branch_rows[:-1], errors)):
            next_state = (
                row.level + row.trend + alpha * error,
                row.trend + alpha * beta * error,
            )
            assert branch_rows[n + 1][7:9] == pytest.approx(
                next_state, abs=1e-6
            ) and row.predicted == pytest.approx(sum(row[7:10]))
            assert n + 7 >= len(branch_rows) or branch_rows[
                n + 7
            ].season == pytest.approx(row.season + gamma * error, abs=1e-6)

        neighbors = product(
            *((param - 0.02, param, param + 0.02) for param in (alpha, beta, gamma))
        )
        candidates = [
            np.round(params, 2)
            for params in (*neighbors, *product((0, 0.1, 0.4, 1), repeat=3))
        ]
        feasible = [
            (a, b, g)
            for a, b, g in candidates
            if 0 <= b <= a <= 1 and 0 <= g <= round(1 - a, 2)
        ]
        min_sse = min(
            reference_min_sse(
                [float(row.revenue) for row in branch_rows[:n_train]], *params
            )
            for params in feasible
        )
        assert (alpha, beta, gamma) in feasible and np.square(
            errors
        ).sum() <= min_sse * (1 + 1e-6) + 1e-6


def random_walk_revenues(*lengths):
    rng = np.random.default_rng(5)
    return [
        900
        + rng.normal(0, 30, n).cumsum()
        + rng.normal(0, 40, n)
        + 25 * (np.arange(n) % 7)
        for n in lengths
    ]


def test_grid_search_finds_best_parameters_without_smoothing_every_series_per_candidate(
    monkeypatch,
):
    batch = random_walk_revenues(40, 14, 90, 15, 40)
    grid = (
        np.array(
            [(a, b, g) for a, b, g in product(range(6), repeat=3) if b <= a <= 5 - g]
        ).T
        / 5
    )
    original_advance = kernels._advance
    batch_sizes = []
    monkeypatch.setattr(
        kernels,
        "_advance",
        lambda *args: batch_sizes.append(args[-1].shape[1]) or original_advance(*args),
    )
    for values, (params, _) in zip(
        batch, kernels._find_best_fits(batch, grid, 7), strict=True
    ):
        min_sse = min(reference_min_sse(values, *candidate) for candidate in grid.T)
        assert reference_min_sse(values, *params) == pytest.approx(min_sse, rel=1e-9)
    assert max(batch_sizes) == len(batch)


def test_grid_search_rejects_unstable_parameters_with_unattainable_sse():
    (values,), grid = (
        random_walk_revenues(2_000),
        np.array([(0.4, 0.4, 0.6), (0.3, 0.3, 0.7), (0.02, 0.0, 0.0)]).T,
    )
    ((params, initial_state),) = kernels._find_best_fits([values], grid, 7)
    predicted = np.reshape(
        kernels._compute_state_path(values, len(values), params, initial_state), (-1, 3)
    ).sum(axis=1)
    assert np.square(values - predicted).sum() <= reference_min_sse(
        values, 0.02, 0, 0
    ) * (1 + 1e-6)
