"""Approximate aggregates from mergeable sketches. Only the sketches are shuffled, never the invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
)

from tillhouse.operators.frames import union_by_name

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_invoices(sales: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate the number of distinct invoice ids per branch code, with a grand total row."""
    per_branch = sales.groupBy("branch_code").agg(
        count("invoice_id").alias("rows_with_id"),
        hll_sketch_agg("invoice_id", sketch_bits).alias("sketch"),
    )
    total = per_branch.agg(
        coalesce(F.sum("rows_with_id"), lit(0)).alias("rows_with_id"),
        hll_union_agg("sketch").alias("sketch"),
    )
    sketches = union_by_name(
        [
            per_branch.withColumn("is_total", lit(False)),
            total.withColumn("is_total", lit(True)),
        ]
    )
    estimate = least(hll_sketch_estimate("sketch"), "rows_with_id")
    return sketches.select(
        "is_total", "branch_code", "rows_with_id", estimate.alias("distinct_invoices")
    )


def basket_quantiles(invoices: DataFrame, accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice amounts per branch, and overall under a null branch id."""
    quantiles = percentile_approx("total_amount", list(QUANTILES.values()), accuracy)
    return (
        invoices.dropna(subset=["branch_id", "total_amount"])
        .rollup("branch_id")
        .agg(
            count("*").alias("invoices"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
