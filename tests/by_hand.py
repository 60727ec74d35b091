"""Row-by-row reference implementations of the forecasting models, using exact fractions and no Spark or NumPy."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from functools import cache
from statistics import mean, pstdev, variance

import pyarrow.parquet as pq

Series = tuple[tuple[date, Fraction], ...]

# As the ridge penalty approaches zero, the fit converges to the least-squares solution with minimum-norm slopes.
EPSILON = Fraction(1, 10**60)


@cache
def all_series(folder: str, *keys: str) -> dict[tuple, Series]:
    """Return the daily revenue series for each combination of grouping keys."""
    totals = defaultdict(lambda: defaultdict(Fraction))
    for row in pq.read_table(f"{folder}/nds_fact_invoice.parquet").to_pylist():
        if all(
            row[name] is not None for name in (*keys, "invoice_date", "total_amount")
        ):
            totals[tuple(row[name] for name in keys)][row["invoice_date"]] += Fraction(
                row["total_amount"]
            )
    return {
        key: tuple(sorted(daily_totals.items())) for key, daily_totals in totals.items()
    }


def chain_revenue_series(folder: str) -> Series:
    """Return chain-wide daily revenue, restricted to dates in the date dimension."""
    calendar = set(
        pq.read_table(f"{folder}/dds_dim_date.parquet")["full_date"].to_pylist()
    )
    return tuple(row for row in all_series(folder).get((), ()) if row[0] in calendar)


@dataclass(frozen=True)
class Example:
    """One day's features and target."""

    day: date
    features: tuple
    target: Fraction


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model."""

    intercept: Fraction
    slopes: Sequence[Fraction]

    def at(self, features: Sequence) -> Fraction:
        return self.intercept + sum(
            slope * value for slope, value in zip(self.slopes, features)
        )

    def errors(self, examples: Sequence[Example]) -> dict:
        return errors(
            [example.target for example in examples],
            [self.at(example.features) for example in examples],
        )


def fit(
    examples: Sequence[Example],
    penalty: Fraction = EPSILON,
    weights: Sequence[Fraction] = (),
) -> LinearFit:
    """Solve the ridge normal equations by Gauss-Jordan elimination, leaving the intercept unpenalised."""
    rows = [(1, *example.features, example.target) for example in examples]
    n_params, weights = len(rows[0]) - 1, weights or [1] * len(rows)
    matrix = [
        [
            Fraction(sum(w * row[i] * row[j] for w, row in zip(weights, rows)))
            for j in range(n_params + 1)
        ]
        for i in range(n_params)
    ]
    for i in range(1, n_params):
        matrix[i][i] += penalty
    for i in range(n_params):
        pivot = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            pivot if k == i else [a - row[i] * b for a, b in zip(row, pivot)]
            for k, row in enumerate(matrix)
        ]
    return LinearFit(matrix[0][-1], [row[-1] for row in matrix[1:]])


def errors(actual: Sequence[Fraction], predicted: Sequence[Fraction]) -> dict:
    """Return the error metrics in the column order of the score tables."""
    residuals = [a - p for a, p in zip(actual, predicted)]
    actual_mean = mean(actual)
    ss_total = sum((a - actual_mean) ** 2 for a in actual)
    return {
        "n": len(actual),
        "mae": float(mean(map(abs, residuals))),
        "rmse": math.sqrt(mean(residual**2 for residual in residuals)),
        "mape": (
            float(
                100 * mean(abs(residual / a) for residual, a in zip(residuals, actual))
            )
            if all(actual)
            else None
        ),
        "r2": (
            float(1 - sum(residual**2 for residual in residuals) / ss_total)
            if ss_total
            else None
        ),
    }


def split(examples: Sequence[Example]) -> tuple[Sequence[Example], Sequence[Example]]:
    """Split the examples chronologically into 80% training and 20% test sets."""
    n_train = len(examples) * 4 // 5
    return examples[:n_train], examples[n_train:]


def centered_moving_average(series: Series, window_size: int) -> Series:
    """Return the centered moving average over complete windows only."""
    windows = (
        series[start : start + window_size]
        for start in range(len(series) - window_size + 1)
    )
    return tuple(
        (window[window_size // 2][0], mean(value for _, value in window))
        for window in windows
    )


def lag_examples(series: Series) -> list[Example]:
    """Build the examples for the lag model."""
    return [
        Example(day, (day.weekday(), day.month, lag), value)
        for (_, lag), (day, value) in zip(series, series[1:])
    ]


def smoothed_examples(series: Series) -> list[Example]:
    """Build the examples for the smoothed trend model."""
    return [
        Example(day, (t, day.weekday(), day.month), value)
        for t, (day, value) in enumerate(centered_moving_average(series, 7))
    ]


def recursive_week_forecast(
    series: Series, model: LinearFit
) -> list[tuple[date, Fraction]]:
    """Forecast seven days with the lag model, using each prediction as the next day's lag."""
    forecast = [series[-1]]
    for _ in range(7):
        day = forecast[-1][0] + timedelta(1)
        forecast.append(
            (day, max(model.at((day.weekday(), day.month, forecast[-1][1])), 0))
        )
    return forecast[1:]


def deterministic_model_scores(series: Series) -> dict[str, dict]:
    """Return error metrics for the three deterministic models in the model comparison."""
    values = [value for _, value in series]
    scores = {"naive_mean": errors(values, [mean(values[-7:])] * len(values))}
    for name, build_examples in (
        ("linear_regression", lag_examples),
        ("smoothed_trend", smoothed_examples),
    ):
        training, held_out = split(build_examples(series))
        scores[name] = fit(training).errors(held_out)
    return scores


def _trend_features(t: int, day: date) -> tuple:
    return (
        t,
        t * t,
        day.weekday(),
        int(day.weekday() > 4),
        day.month,
        math.ceil(day.day / 7),
    )


@cache
def trend_examples(series: Series) -> list[Example]:
    """Build the examples for the adaptive trend model."""
    values = [value for _, value in series]
    cv_squared = (
        variance(values) / mean(values) ** 2
        if len(values) > 1 and mean(values) > 0
        else 0
    )
    window_size = (
        14
        if cv_squared > Fraction("0.25") ** 2
        else 7 if cv_squared > Fraction("0.15") ** 2 else 3
    )
    return [
        Example(day, _trend_features(t, day), value)
        for t, (day, value) in enumerate(
            centered_moving_average(series, window_size)[-30:]
        )
    ]


@cache
def trend_line(series: Series) -> LinearFit | None:
    """Fit the adaptive trend model, or return None if there are fewer than two smoothed days."""
    examples = trend_examples(series)
    if len(examples) < 2:
        return None
    weights = [math.exp(0.5 * t / (len(examples) - 1)) for t in range(len(examples))]
    return fit(
        split(examples)[0],
        Fraction(1),
        [Fraction(weight / sum(weights)) for weight in weights],
    )


def trend_week_forecast(series: Series) -> list[tuple]:
    """Return the adaptive trend model's forecast rows, without rounding to cents."""
    model = trend_line(series)
    examples = trend_examples(series)
    rows = []
    for step in range(1, 8) if model else ():
        day = examples[-1].day + timedelta(step)
        value = float(model.at(_trend_features(len(examples) - 1 + step, day)))
        rows.append(
            (day, f"{day:%A}", max(value, 0.0), max(0.85 * value, 0.0), 1.15 * value)
        )
    return rows


def walk_forward(series: Series) -> list[tuple]:
    """Return (fold, day, actual, predicted, absolute error) for each walk-forward validation step."""
    examples, folds = trend_examples(series), []
    for t in range(7, len(examples)):
        actual = examples[t].target
        predicted = fit(examples[:t], Fraction(1)).at(examples[t].features)
        folds.append(
            (
                t,
                examples[t].day,
                float(actual),
                float(predicted),
                float(abs(actual - predicted)),
            )
        )
    return folds


def stability(series: Series) -> tuple | None:
    """Return the fold count, mean absolute error and stability score, or None if there are no folds."""
    abs_errors = [fold[-1] for fold in walk_forward(series)]
    if not abs_errors:
        return None
    return (
        len(abs_errors),
        mean(abs_errors),
        (
            100 - 100 * pstdev(abs_errors) / mean(abs_errors)
            if mean(abs_errors) >= 1e-6
            else None
        ),
    )


def holt_winters(
    values: Sequence[float], horizon: int, alpha: float, beta: float, gamma: float
) -> tuple[float, list]:
    """Return the sum of squared training errors and the forecasts for the next ``horizon`` steps."""
    level = mean(values[:7])
    trend, seasonals, sse = (
        (mean(values[7:14]) - level) / 7,
        [value - level for value in values[:7]],
        0.0,
    )
    for t, value in enumerate(values):
        residual = value - (level + trend + seasonals[t % 7])
        level, trend, sse = (
            level + trend + alpha * residual,
            trend + alpha * beta * residual,
            sse + residual**2,
        )
        seasonals[t % 7] += gamma * residual
    return sse, [
        level + h * trend + seasonals[(len(values) + h - 1) % 7]
        for h in range(1, horizon + 1)
    ]
