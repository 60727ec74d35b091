"""Business rules for classifying products, payments and customers.

All threshold comparisons are strict, and nulls fall through to each rule's last category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, when

# Exclusive upper price bounds for Budget and Medium product lines.
PRICE_THRESHOLDS = (30, 70)
# Exclusive lower revenue bounds for Standard and Premium customer groups.
SEGMENT_THRESHOLDS = (60_000, 80_000)
# Exclusive upper bounds on the mean rating for High and Medium churn risk.
RATING_THRESHOLDS = (6, 7)
# Payment methods classified as digital (exact match).
DIGITAL_PAYMENTS = ("Ewallet", "Credit card")
# Level, score and recommended action, from the highest churn risk to the lowest.
CHURN_RISKS = (
    ("High", 80, "Urgent loyalty programme"),
    ("Medium", 50, "Discount coupons"),
    ("Low", 20, "Standard service"),
)


def price_category(
    price: Column, cuts: tuple[float, float] = PRICE_THRESHOLDS
) -> Column:
    """Classify a price as Budget, Medium or Premium."""
    return (
        when(price < cuts[0], "Budget")
        .when(price < cuts[1], "Medium")
        .otherwise("Premium")
    )


def payment_type(method: Column) -> Column:
    """Classify a payment method as Digital or Cash."""
    return when(method.isin(*DIGITAL_PAYMENTS), "Digital").otherwise("Cash")


def segment_label(customer_type: Column, gender: Column) -> Column:
    """Concatenate customer type and gender with an underscore, returning null if either is null."""
    return concat(customer_type, lit("_"), gender)


def revenue_segment(
    revenue: Column, cuts: tuple[float, float] = SEGMENT_THRESHOLDS
) -> Column:
    """Classify revenue as Premium, Standard or Economy."""
    return (
        when(revenue > cuts[1], "Premium")
        .when(revenue > cuts[0], "Standard")
        .otherwise("Economy")
    )


def churn_risk(
    rating_sum: Column,
    rating_count: Column,
    cuts: tuple[float, float] = RATING_THRESHOLDS,
) -> Column:
    """Return a struct of ``risk_level``, ``risk_score`` and ``recommendation`` for a group's mean rating.

    Takes the sum and count separately so that floating-point error cannot turn a mean of 6 into 5.999...
    """
    high, medium, low = (
        struct(
            lit(level).alias("risk_level"),
            lit(score).alias("risk_score"),
            lit(action).alias("recommendation"),
        )
        for level, score, action in CHURN_RISKS
    )
    is_high, is_medium = (
        rating_sum < rating_count * lit(threshold).cast("decimal(8,4)")
        for threshold in cuts
    )
    return when(is_high, high).when(is_medium, medium).otherwise(low)
