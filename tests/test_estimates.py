"""Test that sketch estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

from tests.comparing import connect_duckdb
from tillhouse.operators import estimates
from tillhouse.queries import reports


def test_approx_distinct_invoices_are_close_to_exact_count(spark, any_tables):
    counts_sql = "count(nullif(invoice_id, '')), count(DISTINCT nullif(invoice_id, '')) FROM raw_sales"
    with connect_duckdb(any_tables) as connection:
        exact_counts = connection.sql(
            f"SELECT false, nullif(branch_code, ''), {counts_sql} GROUP BY 2 UNION ALL SELECT true, NULL, {counts_sql}"
        ).fetchall()
    actual = {
        row[:2]: row
        for row in reports.approx_distinct_invoices(spark, any_tables).collect()
    }
    assert len(actual) == len(exact_counts)
    for is_total, branch, row_count, distinct_count in exact_counts:
        row = actual[is_total, branch]
        assert row.distinct_invoices <= row.rows_with_id == row_count
        assert abs(row.distinct_invoices - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_invoice_in_multiple_branches_counts_once_in_total(spark):
    sales_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS branch_code", "string(id div 3) AS invoice_id"
    )
    assert all(
        abs(row.distinct_invoices - 100_000) < 5_000
        for row in estimates.distinct_invoices(sales_df).collect()
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, any_tables):
    with connect_duckdb(any_tables) as connection:
        groups = connection.sql(
            """SELECT branch_id, list(total_amount ORDER BY total_amount) FROM nds_fact_invoice
            WHERE branch_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ROLLUP (branch_id) HAVING count(*) > 0"""
        ).fetchall()
    actual = {
        row.branch_id: row
        for row in reports.approx_basket_quantiles(spark, any_tables).collect()
    }
    assert len(actual) == len(groups)
    for branch, amounts in groups:
        assert actual[branch].invoices == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), actual[branch][2:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert math.floor((quantile - 0.001) * len(amounts)) <= max_rank
            assert min_rank <= math.ceil((quantile + 0.001) * len(amounts))


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    invoices_df = spark.range(0, 400_009, numPartitions=40).selectExpr(
        "1L AS branch_id",
        "CAST(id * 7919 % 400009 + 1 AS decimal(18,2)) AS total_amount",
    )
    for row in estimates.basket_quantiles(invoices_df).collect():
        assert all(
            abs(float(rank) / 400_009 - quantile) <= 0.001
            for quantile, rank in zip((0.5, 0.9, 0.99), row[2:])
        )
