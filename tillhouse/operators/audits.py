"""Audits of the rows a load keeps, drops or changes, and reconciliation of the downstream layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import money
from tillhouse.functions.dates import date_key, month_start_from_key
from tillhouse.operators.frames import fan_out, alias_columns, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.normalized import (
    NormalizedStore,
    union_dimensions,
    first_invoices,
)
from tillhouse.operators.screening import get_valid_sales, nullify_empty_strings
from tillhouse.tables import DIMENSIONS, MONEY_SUM_TYPE, SALE_COLUMNS
from tillhouse.workspace import stage

# An invoice counts as changed if its stored and incoming rows differ in any of these columns.
COMPARED_COLUMNS = ("invoice_date", "quantity", "unit_price", "total_amount", "rating")


def compute_load_counts(screened: DataFrame) -> DataFrame:
    """Return the read, rejected, duplicate and loaded row counts and the loaded revenue per branch code."""
    read_counts = screened.groupBy("branch_code").agg(
        count("*").alias("read"), count("reason").alias("rejected")
    )
    deduplicated = first_invoices(
        get_valid_sales(screened), "branch_code", "total_amount"
    )
    loaded = deduplicated.select(
        "branch_code", "total_amount", lit(True).alias("loaded")
    )
    return (
        union_by_name([read_counts, loaded])
        .groupBy("branch_code")
        .agg(
            F.sum("read").alias("rows_read"),
            F.sum("rejected").alias("rows_rejected"),
            (F.sum("read") - F.sum("rejected") - count("loaded")).alias(
                "rows_repeated"
            ),
            count("loaded").alias("rows_loaded"),
            money.total("total_amount").alias("revenue_loaded"),
        )
    )


def find_duplicate_invoices(raw_sales: DataFrame) -> DataFrame:
    """Return duplicated invoice ids. One version means exact duplicates; several mean conflicting records."""
    versions = (
        nullify_empty_strings(raw_sales)
        .filter(col("invoice_id").isNotNull())
        .groupBy(*SALE_COLUMNS)
        .agg(
            count("*").alias("sent"),
            F.min("source_seq").alias("first"),
            F.max("source_seq").alias("last"),
        )
    )
    received_amount = money.sum_or_zero(col("total_amount") * col("sent"))
    first_amount = coalesce(min_by("total_amount", "first"), lit(0))
    return (
        versions.groupBy("invoice_id")
        .agg(
            F.sum("sent").alias("copies"),
            count("*").alias("versions"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
            (received_amount - first_amount)
            .cast(MONEY_SUM_TYPE)
            .alias("surplus_amount"),
        )
        .filter(col("copies") > 1)
    )


def find_city_conflicts(sales: DataFrame) -> DataFrame:
    """List the cities of each branch that has more than one, flagging the city that a load keeps."""
    cities = stage(
        sales.filter(col("branch_code").isNotNull())
        .groupBy("branch_code", "city")
        .agg(count("*").alias("row_count"), F.min("source_seq").alias("first_seq"))
    )
    branches = cities.groupBy("branch_code").agg(
        count("*").alias("cities"), F.min("first_seq").alias("loaded_seq")
    )
    conflicts = lookup(cities, {"branch_code": branches.filter(col("cities") > 1)})
    return conflicts.select(
        *cities.columns, (col("first_seq") == col("loaded_seq")).alias("is_loaded")
    )


def find_reload_changes(sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the invoice ids that replacing ``invoices`` with ``sales`` would add, remove or change."""

    def group_by_invoice_id(df: DataFrame) -> GroupedData:
        # Both sides are sorted for the aggregation and the join; a leading hash key speeds up the sort.
        return df.dropna(subset=["invoice_id"]).groupBy(
            xxhash64("invoice_id").alias("id_hash"), "invoice_id"
        )

    compared_values = struct(*COMPARED_COLUMNS)
    incoming = group_by_invoice_id(sales).agg(
        min_by(compared_values, "source_seq").alias("new")
    )
    # All stored rows for an id equal the incoming row if and only if their min and max both do.
    stored = group_by_invoice_id(invoices).agg(
        count("*").alias("stored_rows"),
        money.total("total_amount").alias("old_amount"),
        F.min(compared_values).alias("lowest"),
        F.max(compared_values).alias("highest"),
    )
    change_kind = (
        when(col("stored_rows").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when((col("lowest") != col("new")) | (col("highest") != col("new")), "changed")
    )
    compared = incoming.join(stored, ["id_hash", "invoice_id"], "full").select(
        "invoice_id",
        change_kind.alias("change_kind"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        "old_amount",
        col("new.total_amount").alias("new_amount"),
    )
    return compared.filter(col("change_kind").isNotNull())


def find_unmatched_ids(store: NormalizedStore) -> DataFrame:
    """Return the invoices' orphaned foreign keys, including nulls, with sales totals for each."""
    foreign_keys = store.invoices.select(
        fan_out(
            {"dimension": dim.name, "member_id": col(dim.id_column)}
            for dim in DIMENSIONS
        ),
        "invoice_date",
        "total_amount",
    )
    key_totals = foreign_keys.groupBy("dimension", "member_id").agg(
        count("*").alias("invoices"),
        money.total("total_amount").alias("revenue"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    unmatched = key_totals.join(
        union_dimensions(store.dimensions), ["dimension", "member_id"], "left_anti"
    )
    return unmatched.withColumnRenamed("member_id", "missing_id")


def reconcile_layers(
    invoices: DataFrame, star_sales: DataFrame, mart: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each layer's monthly row count and revenue, and its shortfall against the normalized store.

    The ``daily`` layer is the subset of the star schema's sales that the calendar covers.
    """

    def aggregate_by_day(df: DataFrame, day_key: Column) -> DataFrame:
        measures = count("*").alias("rows"), money.total("total_amount").alias(
            "revenue"
        )
        return df.groupBy(day_key.alias("date_key")).agg(*measures)

    star_daily = aggregate_by_day(star_sales, col("date_key")).join(
        calendar, "date_key", "left"
    )
    star_layers = when(col("full_date").isNull(), lit(["star"])).otherwise(
        lit(["star", "daily"])
    )
    daily = union_by_name(
        [
            aggregate_by_day(invoices, date_key("invoice_date")).withColumn(
                "layer", lit("nds")
            ),
            aggregate_by_day(mart, date_key("invoice_date")).withColumn(
                "layer", lit("mart")
            ),
            star_daily.withColumn("layer", explode(star_layers)),
        ]
    )
    layers = ("nds", "star", "mart", "daily")
    sums = {}
    for layer in layers:
        is_layer = col("layer") == layer
        sums[f"{layer}_rows"] = F.sum(when(is_layer, col("rows")).otherwise(0))
        sums[f"{layer}_revenue"] = money.sum_or_zero(when(is_layer, col("revenue")))
    monthly = daily.groupBy(
        month_start_from_key(col("date_key")).alias("month_start")
    ).agg(*alias_columns(sums))
    layer_metrics = fan_out(
        {
            "layer": layer,
            "month_start": col("month_start"),
            "row_count": col(f"{layer}_rows"),
            "revenue": col(f"{layer}_revenue"),
            "rows_lost": col("nds_rows") - col(f"{layer}_rows"),
            "revenue_lost": (col("nds_revenue") - col(f"{layer}_revenue")).cast(
                MONEY_SUM_TYPE
            ),
        }
        for layer in layers
    )
    return monthly.select(layer_metrics)


def summarize_outputs(
    outputs: Mapping[str, DataFrame], amount_cols: Mapping[str, str]
) -> DataFrame:
    """Return each output's ``name``, ``row_count`` and ``amount``, the sum of its column in ``amount_cols``."""
    tagged_dfs = [
        df.select(
            lit(name).alias("name"),
            lit(True).alias("counted"),
            (col(amount_cols[name]) if name in amount_cols else lit(None))
            .cast(MONEY_SUM_TYPE)
            .alias("amount"),
        )
        for name, df in outputs.items()
    ]
    # Add an uncounted placeholder row per output so that empty outputs still appear in the result.
    names = (
        tagged_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(outputs))).alias("name"))
    )
    measures = count("counted").alias("row_count"), money.total("amount").alias(
        "amount"
    )
    return union_by_name([*tagged_dfs, names]).groupBy("name").agg(*measures)
