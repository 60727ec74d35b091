"""Streaming jobs that load sales incrementally. They use no watermarks, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.dates import month_key, utc_date
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.revenue import aggregate_daily_totals
from tillhouse.operators.screening import get_valid_sales, validate_feed
from tillhouse.sources.sales_files import validate_lines, validate_text_scan
from tillhouse.streaming.batch_tables import AppendTable, UpsertTable
from tillhouse.streaming.job import StreamJob, get_distinct_dates, held
from tillhouse.tables import (
    MART,
    MONEY_SUM_TYPE,
    REJECTED_SALES,
    SALE_COLUMNS,
    Dimension,
    Table,
)

VALIDATED_SALES = Table(
    "screened_sales",
    {**REJECTED_SALES.columns, **SALE_COLUMNS, "destination": "string"},
    partition_by="destination",
)
DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "branch_code": "string",
        "full_date": "date",
        "invoices": "bigint",
        "revenue": MONEY_SUM_TYPE,
        "late_invoices": "bigint",
        "month_key": "int",
    },
    partition_by="month_key",
)


class ValidatedLoad(StreamJob):
    """A streaming job that appends valid rows to a table and quarantines invalid rows.

    Both outputs are partitions of the same batch, so they are written in one pass and committed together.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = AppendTable(spark, folder, VALIDATED_SALES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        values = {name: when(is_valid, col(name)) for name in SALE_COLUMNS}
        destination = when(is_valid, "loaded").otherwise("quarantine")
        self.table.write(
            batch.withColumns({**values, "destination": destination}), batch_id
        )

    def loaded(self) -> DataFrame:
        """Return the typed sales loaded so far."""
        return (
            self.table.read()
            .filter(col("destination") == "loaded")
            .select("source_seq", *SALE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with their rejection reasons."""
        return REJECTED_SALES.conform(
            self.table.read().filter(col("destination") == "quarantine")
        )


class CsvIngest(ValidatedLoad):
    """Validate sales files as they arrive and load each exactly once.

    The input comes from :func:`~tillhouse.streaming.job.read_text_stream` or is a stream of already numbered
    lines. In both cases files arrive whole, so a header is in the same batch as its data lines.
    """

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(
            (
                validate_lines(batch)
                if "line_seq" in batch.columns
                else validate_text_scan(batch)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return loaded and rejected row counts and loaded revenue for each file with data lines."""
        return (
            self.table.read()
            .groupBy("file_name")
            .agg(
                count_if(col("reason").isNull()).alias("rows_loaded"),
                count("reason").alias("rows_rejected"),
                money.total("total_amount").alias("revenue"),
            )
        )


def _with_first_seen_markers(validated: DataFrame) -> DataFrame:
    """Add a marker row with the lowest ``source_seq`` of each invoice ID first seen in the current batch.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates of an ID to one task.
    This aggregation avoids both and keeps only three values of state per ID. In a streaming query the current
    timestamp is fixed per batch, even on replay, so it identifies which batches contained the ID.
    """
    with_id = (
        get_valid_sales(validated)
        .filter(col("invoice_id").isNotNull())
        .withColumn("seen", current_timestamp())
    )
    invoice_state = with_id.groupBy("invoice_id").agg(
        F.min("source_seq").alias("first_seq"),
        (F.min("seen") == F.max("seen")).alias("is_new"),
    )
    return union_by_name(
        [validated, invoice_state.filter("is_new").select("first_seq")]
    )


def _drop_duplicate_invoices(batch_with_markers: DataFrame) -> DataFrame:
    """Deduplicate a batch by dropping valid rows that have an invoice ID but no first-seen marker."""
    marker_count = count("first_seq").over(
        Window.partitionBy(coalesce("source_seq", "first_seq"))
    )
    data_rows = batch_with_markers.withColumn("marks", marker_count).filter(
        col("first_seq").isNull()
    )
    return data_rows.filter("marks > 0 OR invoice_id IS NULL OR reason IS NOT NULL")


class InvoiceLoad(ValidatedLoad):
    """Keep the first row per invoice, however late duplicates arrive. Input must be in ``source_seq`` order."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_first_seen_markers(validate_feed(stream.drop("arrived_at")))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(_drop_duplicate_invoices(batch), batch_id)

    def result(self) -> DataFrame:
        return self.loaded()


class DailyRevenueLoad(StreamJob):
    """Maintain daily revenue per branch, updating totals for late invoices. Input must be in ``source_seq`` order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, folder, DAILY_REVENUE, ["month_key", "full_date", "branch_code"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = (
            "source_seq",
            "invoice_id",
            "invoice_date",
            "branch_code",
            "total_amount",
            "arrived_at",
            "reason",
        )
        return _with_first_seen_markers(validate_feed(stream).select(*columns))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        late_count = count_if(utc_date("arrived_at") > col("invoice_date")).alias(
            "late_invoices"
        )
        totals = aggregate_daily_totals(
            _drop_duplicate_invoices(get_valid_sales(batch)),
            ["branch_code"],
            late_count,
        )
        with held(
            totals.withColumn("month_key", month_key("full_date"))
        ) as batch_totals:
            days = get_distinct_dates(batch_totals)
            months = {int(day[:7].replace("-", "")) for day in days}
            stored = self.table.before(batch_id).filter(
                col("month_key").isin(months) & col("full_date").isin(days)
            )
            merged_totals = (
                union_by_name([batch_totals.withColumn("changed", lit(True)), stored])
                .groupBy(*self.table.keys)
                .agg(
                    F.sum("invoices").alias("invoices"),
                    money.total("revenue").alias("revenue"),
                    F.sum("late_invoices").alias("late_invoices"),
                    F.max("changed").alias("changed"),
                )
            )
            self.table.write(merged_totals.filter("changed"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("month_key")


class MartLoad(StreamJob):
    """Enrich streaming invoices with names from the dimension tables and append them to the denormalized mart."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: Mapping[Dimension, DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self.dimensions = dimensions
        self.table = AppendTable(spark, folder, MART)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(
            detailed_sales(NormalizedStore(batch, self.dimensions)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
