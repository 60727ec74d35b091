"""Names and schemas of every table that the library reads or writes.

Table prefixes identify the layer: ``nds`` is the normalized data store, ``dds`` the star schema, ``mart``
the denormalized dashboard tables, ``meta`` the load and data quality metadata, and ``ml`` the forecasts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
RATING_TYPE = "decimal(4,1)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark SQL types, and optional partition column."""

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, as accepted by Spark readers."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from ``rows`` in schema order and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for ``rows`` with this table's schema and partitioning. Overwrites replace all partitions."""
        writer = self.conform(rows).write.option("partitionOverwriteMode", "static")
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {nulls} WHERE false")

    def row(self, spark: SparkSession, *values: object) -> DataFrame:
        """Return a single-row DataFrame with this table's schema, built from literal values."""
        casts = ", ".join(
            f"CAST(? AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {casts}", list(values))

    def plus(self, **columns: str) -> Table:
        """Return a copy of this table with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


_MEASURES = {
    "quantity": "int",
    "unit_price": MONEY_TYPE,
    "total_amount": MONEY_TYPE,
    "tax_amount": MONEY_TYPE,
    "cogs": MONEY_TYPE,
    "gross_income": MONEY_TYPE,
    "rating": RATING_TYPE,
}

SALE_COLUMNS = {
    "invoice_id": "string",
    "invoice_date": "date",
    "invoice_time": "string",
    "branch_code": "string",
    "city": "string",
    "customer_type": "string",
    "gender": "string",
    "payment_method": "string",
    "product_line_name": "string",
    **_MEASURES,
}

RAW_SALES = Table(
    "raw_sales",
    {
        "source_seq": "bigint",
        **SALE_COLUMNS,
        "invoice_date": "string",
        "arrived_at": "timestamp",
    },
)
SALES_LINES = Table(
    "sales_csv_lines", {"line_seq": "bigint", "file_name": "string", "line": "string"}
)

BRANCHES = Table(
    "nds_dim_branch", {"branch_id": "bigint", "branch_code": "string", "city": "string"}
)
PRODUCT_LINES = Table(
    "nds_dim_product_line",
    {
        "product_line_id": "bigint",
        "product_line_name": "string",
        "unit_price": MONEY_TYPE,
    },
)
PAYMENTS = Table(
    "nds_dim_payment", {"payment_id": "bigint", "payment_method": "string"}
)
CUSTOMER_TYPES = Table(
    "nds_dim_customer_type", {"customer_type_id": "bigint", "type_name": "string"}
)
GENDERS = Table("nds_dim_gender", {"gender_id": "bigint", "gender_name": "string"})
INVOICES = Table(
    "nds_fact_invoice",
    {
        "invoice_id": "string",
        "invoice_date": "date",
        "invoice_time": "string",
        "branch_id": "bigint",
        "customer_type_id": "bigint",
        "gender_id": "bigint",
        "payment_id": "bigint",
        "product_line_id": "bigint",
        **_MEASURES,
    },
)
# The invoice table as written by loads: lineage columns trace each row to its delivery and source position.
INVOICES_WITH_LINEAGE = INVOICES.plus(source_seq="bigint", delivery_id="string")

STAR_BRANCHES = Table("dds_dim_branch", {"branch_key": "bigint", **BRANCHES.columns})
STAR_PRODUCTS = Table(
    "dds_dim_product",
    {"product_key": "bigint", **PRODUCT_LINES.columns, "price_category": "string"},
)
STAR_CUSTOMERS = Table(
    "dds_dim_customer",
    {
        "customer_key": "bigint",
        "customer_type_id": "bigint",
        "customer_type_name": "string",
        "gender_id": "bigint",
        "gender_name": "string",
        "customer_segment": "string",
    },
)
STAR_PAYMENTS = Table(
    "dds_dim_payment",
    {"payment_key": "bigint", **PAYMENTS.columns, "payment_type": "string"},
)
STAR_DIMENSIONS = (STAR_BRANCHES, STAR_PRODUCTS, STAR_CUSTOMERS, STAR_PAYMENTS)
CALENDAR = Table("dds_dim_date", {"date_key": "bigint", "full_date": "date"})
STAR_SALES = Table(
    "dds_fact_sales",
    {
        "invoice_id": "string",
        "date_key": "int",
        "branch_key": "bigint",
        "product_key": "bigint",
        "customer_key": "bigint",
        "payment_key": "bigint",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "total_amount": MONEY_TYPE,
        "tax_amount": MONEY_TYPE,
        "gross_income": MONEY_TYPE,
        "rating": RATING_TYPE,
    },
)

MART = Table(
    "mart_detailed_sales",
    {
        "invoice_id": "string",
        "invoice_date": "date",
        "invoice_time": "string",
        "city": "string",
        "product_line_name": "string",
        "customer_type": "string",
        "gender": "string",
        "payment_method": "string",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "total_amount": MONEY_TYPE,
        "gross_income": MONEY_TYPE,
        "rating": RATING_TYPE,
    },
)
BRANCH_REVENUE = Table(
    "mart_branch_daily_revenue",
    {
        "branch_code": "string",
        "full_date": "date",
        "invoices": "bigint",
        "revenue": MONEY_SUM_TYPE,
        "outcome": "string",
        "delivery_id": "string",
        "month_key": "int",
    },
    partition_by="month_key",
)

REJECTED_SALES = Table(
    "meta_rejected_sales",
    {
        "source_seq": "bigint",
        "file_name": "string",
        "line": "string",
        "reason": "string",
    },
)
REJECTED_BY_DELIVERY = Table(
    "meta_rejected_by_delivery",
    {**REJECTED_SALES.columns, "delivery_id": "string"},
    partition_by="delivery_id",
)
MERGED_DELIVERIES = Table("meta_folded_deliveries", {"delivery_id": "string"})
STARTED_MERGES = Table("meta_begun_folds", {"delivery_id": "string"})
LOAD_REPORT = Table(
    "meta_load_report",
    dict.fromkeys(("rows_read", "rows_offered", "rows_loaded"), "bigint"),
)
REFRESH_PROGRESS = Table(
    "meta_refresh_progress", {"run_id": "string", "stages_done": "int"}
)
QUALITY_LOG = Table(
    "meta_quality_log",
    {
        "log_id": "int",
        "check_name": "string",
        "check_date": "timestamp",
        "status": "string",
        "error_count": "bigint",
        "error_message": "string",
        "severity": "string",
        "table_name": "string",
    },
)
QUALITY_VIOLATIONS = Table(
    "meta_quality_violations",
    {
        "check_name": "string",
        "severity": "string",
        "invoice_id": "string",
        "invoice_date": "date",
        "branch_id": "bigint",
        "quantity": "int",
        "total_amount": MONEY_TYPE,
        "rating": RATING_TYPE,
    },
)

_BRANCH_FORECAST_COLUMNS = {
    "branch_id": "bigint",
    "forecast_date": "date",
    "predicted_revenue": MONEY_TYPE,
    "lower_bound": MONEY_TYPE,
    "upper_bound": MONEY_TYPE,
}
STORED_FORECASTS = Table(
    "ml_sales_forecast", {"forecast_id": "bigint", **_BRANCH_FORECAST_COLUMNS}
)
CURRENT_FORECASTS = Table(
    "ml_current_forecast",
    {
        **_BRANCH_FORECAST_COLUMNS,
        "outcome": "string",
        "run_id": "string",
        "month_key": "int",
    },
    partition_by="month_key",
)
TREND_FORECAST = Table(
    "ml_trend_forecast",
    {
        "forecast_date": "date",
        "weekday": "string",
        "predicted_revenue": "double",
        "lower_bound": "double",
        "upper_bound": "double",
    },
)
TREND_REPORT = Table(
    "ml_trend_report",
    {
        "n_days": "bigint",
        "first_date": "date",
        "last_date": "date",
        "mean_revenue": "double",
        "volatility": "double",
        "smoothing_rows": "int",
        **dict.fromkeys(("r2", "mae", "mape"), "double"),
    },
)
FOREST_SCORES = Table("ml_forest_scores", {"r2": "double", "mae": "double"})
SEASONAL_SCORES = Table(
    "ml_seasonal_scores", {"branch_id": "bigint", "r2": "double", "mae": "double"}
)
POOLED_LAG_MODEL = Table(
    "ml_pooled_lag_model",
    {"n_train": "bigint", "intercept": "double", "slopes": "array<double>"},
)


@dataclass(frozen=True)
class Dimension:
    """A normalized dimension and its source column in the sales data.

    The table's columns must be ordered as surrogate key, natural key, then any attributes.
    """

    name: str
    table: Table
    sales_column: str

    @property
    def id_column(self) -> str:
        """The surrogate key column referenced by invoices."""
        return list(self.table.columns)[0]

    @property
    def member_column(self) -> str:
        """The natural key column, which holds the dimension member's text value."""
        return list(self.table.columns)[1]


BRANCH = Dimension("branch", BRANCHES, "branch_code")
PRODUCT_LINE = Dimension("product_line", PRODUCT_LINES, "product_line_name")
PAYMENT = Dimension("payment", PAYMENTS, "payment_method")
CUSTOMER_TYPE = Dimension("customer_type", CUSTOMER_TYPES, "customer_type")
GENDER = Dimension("gender", GENDERS, "gender")
DIMENSIONS = (BRANCH, PRODUCT_LINE, PAYMENT, CUSTOMER_TYPE, GENDER)
