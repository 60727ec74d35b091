"""The denormalized sales mart for dashboards, and the reference lists exported with it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_first,
    monotonically_increasing_id,
)

from tillhouse.operators.lookup import DIMENSION_BYTES, lookup
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.tables import BRANCH, CUSTOMER_TYPE, GENDER, MART, PAYMENT, PRODUCT_LINE

# Number of mart rows shown in the dashboard's detail table.
DETAIL_ROWS = 10_000
# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_IDS_PER_PARTITION = 2**33

# The label column each dimension adds to the mart. Branches are joined first: only that join may need a
# shuffle, and the rows are narrowest before the labels are added.
_LABELS = {
    BRANCH: "city",
    PRODUCT_LINE: "product_line_name",
    CUSTOMER_TYPE: "type_name AS customer_type",
    GENDER: "gender_name AS gender",
    PAYMENT: "payment_method",
}


def detailed_sales(store: NormalizedStore) -> DataFrame:
    """Inner-join the invoices to all five dimensions, replacing foreign keys with labels."""
    label_tables = {
        dimension.id_column: store.dimensions[dimension].selectExpr(
            dimension.id_column, label
        )
        for dimension, label in _LABELS.items()
    }
    return MART.conform(
        lookup(store.invoices, label_tables, broadcast_up_to=DIMENSION_BYTES)
    )


def take_lowest_invoice_ids(mart: DataFrame, limit: int = DETAIL_ROWS) -> DataFrame:
    """Return the first ``limit`` mart rows by invoice id; the other columns break ties, and nulls sort last.

    Each partition keeps its local top N. An intermediate stage reduces these so that few rows reach the final task.
    """
    order = [asc_nulls_last(name) for name in MART.columns]
    local_top_n = mart.sortWithinPartitions(order).filter(
        monotonically_increasing_id() % _IDS_PER_PARTITION < limit
    )
    num_partitions = max(
        math.isqrt(int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 2
    )
    return local_top_n.repartition(num_partitions).orderBy(order).limit(limit)


def sort_products_by_price(products: DataFrame) -> DataFrame:
    """Sort the star schema's products by descending price. Null prices come first, as they count as Premium."""
    price_list = products.select("product_line_name", "unit_price", "price_category")
    return price_list.orderBy(
        desc_nulls_first("unit_price"), asc_nulls_last("product_line_name")
    )


def list_branches(branches: DataFrame) -> DataFrame:
    """Return each branch's code and city."""
    return branches.select("branch_code", "city")
