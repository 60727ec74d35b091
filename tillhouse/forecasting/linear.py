"""Fit linear models to any number of series in a single job.

Spark aggregates each series' training rows into moments, so only a small linear system is solved
outside the JVM. The result is a *models* DataFrame with one row per series that has training data:

- ``intercept``, ``slopes`` and ``n_train``: the fitted coefficients and the training row count;
- ``n_rows``, ``last_date`` and ``last_value``: the forecast origin;
- ``history``: the series' input rows, so that scoring needs no second scan or join. Spark prunes
  this column from queries that only forecast.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    first,
    inline,
    max_by,
    struct,
)

from tillhouse.forecasting.kernels import solve_slopes
from tillhouse.forecasting.series import ordered_series_window, series_window

_N_TRAIN = "count_if(split = 'train') AS n_train"


@dataclass(frozen=True)
class LinearModel(ABC):
    """A regression of ``target`` on unscaled ``features``, with an intercept."""

    target: str
    features: tuple[str, ...]

    def fit(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Fit one model per series. ``df`` must contain the feature, target and ``split`` columns."""
        actual = col(self.target).cast("double")
        return self._fit(
            df,
            keys,
            count("*").alias("n_rows"),
            F.max("full_date").alias("last_date"),
            max_by(actual, "full_date").alias("last_value"),
            collect_list(
                struct("full_date", "split", actual.alias("actual"), *self.features)
            ).alias("history"),
        )

    def predict(self, **features: Column) -> Column:
        """Predict from ``intercept`` and ``slopes``. Omitted features default to the column of the same name."""
        values = (features.get(name, col(name)) for name in self.features)
        return sum(
            (col("slopes")[index] * value for index, value in enumerate(values)),
            col("intercept"),
        )

    def scored(self, models: DataFrame) -> DataFrame:
        """Explode each model's history into rows with ``split``, ``actual``, ``predicted`` and the model columns."""
        exploded = models.select(
            *(name for name in models.columns if name != "history"), inline("history")
        )
        return exploded.withColumn("predicted", self.predict())

    @abstractmethod
    def _fit(
        self, df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Return ``n_train``, ``extra_aggs``, ``slopes`` and ``intercept`` for each group with training rows."""

    @property
    def _variables(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    @property
    def _pairs(self) -> list[tuple[str, str]]:
        """The variable pairs for the cross products, in the order that the solver expects."""
        return [
            *combinations_with_replacement(self.features, 2),
            *((name, self.target) for name in self.features),
        ]

    def _solve(self, moments: DataFrame, penalty: float) -> DataFrame:
        """Solve for ``slopes`` and ``intercept``, then drop the input ``means`` and centred ``products``."""
        n_features = len(self.features)
        slopes = solve_slopes(
            concat(F.slice("means", 1, n_features), "products"), n_features, penalty
        )
        dot_product_sql = " + ".join(
            f"slopes[{index}] * means[{index}]" for index in range(n_features)
        )
        fitted = moments.withColumn("slopes", slopes).selectExpr(
            "*", f"means[{n_features}] - ({dot_product_sql}) AS intercept"
        )
        return fitted.drop("means", "products")


@dataclass(frozen=True)
class LeastSquares(LinearModel):
    """Ordinary least squares. Uses the minimum-norm slopes when the solution is not unique."""

    def fit_pooled(self, df: DataFrame) -> DataFrame:
        """Fit a single model across all series. Returns one row, or no rows if there is no training data."""
        return self._fit(df, ())

    def _fit(
        self, df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        train_exprs = {
            name: f"if(split = 'train', double({name}), null)"
            for name in self._variables
        }
        means = ", ".join(f"avg({expr})" for expr in train_exprs.values())
        products = ", ".join(
            f"covar_pop({train_exprs[a]}, {train_exprs[b]})" for a, b in self._pairs
        )
        moments = df.groupBy(*keys).agg(
            F.expr(_N_TRAIN),
            *extra_aggs,
            F.expr(f"array({means}) AS means"),
            F.expr(f"array({products}) AS products"),
        )
        return self._solve(moments.filter("n_train > 0"), penalty=0.0)


@dataclass(frozen=True)
class Ridge(LinearModel):
    """Least squares weighted by the ``weight`` column, with an L2 ``penalty`` on the slopes.

    Spark has no weighted covariance, so the moments are derived from sums. The target is offset by the
    series' first value to avoid losing precision when revenue is large relative to its variation.
    """

    penalty: float
    weight: str

    def walk_forward(
        self, df: DataFrame, keys: Sequence[str], min_train: int
    ) -> DataFrame:
        """Predict each row from an unweighted fit to all preceding rows, requiring at least ``min_train`` of them.

        The moments are computed from running sums, which avoids duplicating rows across folds.
        """
        train_window = ordered_series_window(keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sums = (
            F.expr(f"sum({term})").over(train_window).alias(name)
            for name, term in self._terms("1D").items()
        )
        folds = (
            self._with_origin(df, keys)
            .select("*", *sums)
            .filter(col("sum_weight") >= min_train)
        )
        fitted = self._solve(
            folds.selectExpr(*df.columns, *self._moments()), self.penalty
        )
        return fitted.select(*df.columns, self.predict().alias("predicted"))

    def _fit(
        self, df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        terms = self._terms(f"if(split = 'train', {self.weight}, 0D)")
        sums = (F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
        aggregated = (
            self._with_origin(df, keys)
            .groupBy(*keys, "origin")
            .agg(F.expr(_N_TRAIN), *extra_aggs, *sums)
        )
        passthrough_cols = (
            name for name in aggregated.columns if name not in (*terms, "origin")
        )
        return self._solve(
            aggregated.filter("n_train > 0").selectExpr(
                *passthrough_cols, *self._moments()
            ),
            self.penalty,
        )

    def _with_origin(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.withColumn("origin", first(self.target).over(series_window(keys)))

    def _terms(self, weight_expr: str) -> dict[str, str]:
        """Map each sum's column name to the per-row SQL expression that it aggregates."""
        exprs = {
            **{name: name for name in self.features},
            self.target: f"({self.target} - origin)",
        }
        return {
            "sum_weight": weight_expr,
            **{
                f"sum_{name}": f"{weight_expr} * {exprs[name]}"
                for name in self._variables
            },
            **{
                f"sum_{a}_by_{b}": f"{weight_expr} * {exprs[a]} * {exprs[b]}"
                for a, b in self._pairs
            },
        }

    def _moments(self) -> tuple[str, str]:
        """Return SQL expressions that derive ``means`` and ``products`` from the weighted sums."""
        means = ", ".join(f"sum_{name} / sum_weight" for name in self.features)
        products = ", ".join(
            f"sum_{a}_by_{b} - sum_{a} * sum_{b} / sum_weight" for a, b in self._pairs
        )
        return (
            f"array({means}, origin + sum_{self.target} / sum_weight) AS means",
            f"array({products}) AS products",
        )
