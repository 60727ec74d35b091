"""The four data quality checks, applicable to both stored and incoming invoices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.operators.frames import fan_out
from tillhouse.operators.lookup import lookup
from tillhouse.workspace import stage


@dataclass(frozen=True)
class Check:
    """A data quality rule with its severity and the SQL predicate that matches failing rows."""

    name: str
    severity: str
    fails_when: str


# The only cross-row check: `repeated` is true when an id, including null, occurs more than once.
DUPLICATE_INVOICES = Check("duplicate_invoices", "HIGH", "repeated")
ROW_CHECKS = (
    Check("null_values", "HIGH", "invoice_id IS NULL OR total_amount IS NULL"),
    Check("rating_range", "MEDIUM", "rating NOT BETWEEN 0 AND 10"),
    Check("quantity_positive", "HIGH", "quantity <= 0"),
)
CHECKS = (DUPLICATE_INVOICES, *ROW_CHECKS)


def build_row_error_counts() -> list[Column]:
    """Build aggregates for ``rows_checked`` and each row-level check's error count, aliased to the check name."""
    error_counts = (
        count_if(expr(check.fails_when)).alias(check.name) for check in ROW_CHECKS
    )
    return [count("*").alias("rows_checked"), *error_counts]


def run_checks(invoices: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Run all checks in a single scan and return one row per check and group (always four rows if ungrouped).

    The duplicate check counts duplicated ids, not surplus rows.
    """
    per_id = invoices.groupBy(*group_cols, "invoice_id").agg(*build_row_error_counts())
    count_cols = ("rows_checked", *(check.name for check in ROW_CHECKS))
    counts = per_id.groupBy(*group_cols).agg(
        count_if(col("rows_checked") > 1).alias(DUPLICATE_INVOICES.name),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
    )
    results = (
        {
            "check_no": check_no,
            "check_name": check.name,
            "rows_checked": col("rows_checked"),
            "error_count": col(check.name),
            **build_status_columns([check]),
        }
        for check_no, check in enumerate(CHECKS, start=1)
    )
    return counts.select(*group_cols, fan_out(results))


def build_status_columns(checks: Sequence[Check]) -> dict[str, Column]:
    """Derive ``status`` and the highest failing ``severity`` from error count columns named after the checks."""
    failed_severities = (
        when(col(check.name) > 0, severity)
        for severity in ("HIGH", "MEDIUM")
        for check in checks
        if check.severity == severity
    )
    max_severity = coalesce(*failed_severities, lit("LOW"))
    return {
        "status": when(max_severity == "LOW", "PASSED").otherwise("FAILED"),
        "severity": max_severity,
    }


def find_violations(invoices: DataFrame) -> DataFrame:
    """Return each invoice row once per check that it fails, with ``check_name`` and ``severity``.

    Duplicate ids are aggregated and joined back, because a window would shuffle all rows for an id
    to a single task.
    """
    duplicate_ids = (
        invoices.groupBy("invoice_id")
        .agg((count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    flagged = lookup(
        invoices, {"invoice_id": stage(duplicate_ids)}, "left", null_matches=True
    )
    violations = (
        when(
            expr(check.fails_when),
            struct(
                lit(check.name).alias("check_name"),
                lit(check.severity).alias("severity"),
            ),
        )
        for check in CHECKS
    )
    invalid_rows = flagged.filter(
        " OR ".join(f"({check.fails_when})" for check in CHECKS)
    )
    return invalid_rows.select(
        inline(array_compact(array(*violations))), *invoices.columns
    )
