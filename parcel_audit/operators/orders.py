"""Web-shop order analytics: pricing, daily sales, customer value and tiers.

Money is computed in decimals from the exact decimal text of each double and
rounded half away from zero only at the end, so results do not depend on
binary floating point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.amounts import exact_decimal, mean_money, money
from parcel_audit.functions.times import utc_date

PRICE_TYPE = "decimal(20,8)"

# Order value thresholds: high-value orders, and the size classes.
HIGH_VALUE_ABOVE = 200
LARGE_ABOVE = 300
MEDIUM_ABOVE = 100

# Customer tiers by total spend.
VIP_ABOVE = 1000
PREMIUM_ABOVE = 500
ACTIVE_WITHIN_DAYS = 30


def price_orders(orders: DataFrame) -> DataFrame:
    """Subtotal, discount, total, high-value flag and size class of each order line."""
    qty = F.col("quantity").cast("decimal(10,0)")
    price = exact_decimal("unit_price", PRICE_TYPE)
    shipping = exact_decimal("shipping_cost", PRICE_TYPE)
    pct = F.col("discount_percent").cast("decimal(5,0)")
    subtotal = qty * price
    discount = subtotal * pct * F.lit(0.01).cast("decimal(3,2)")
    total = subtotal - discount + shipping
    priced = orders.select(
        "order_id", "customer_id", "order_date", "quantity",
        money(subtotal).alias("subtotal"),
        money(discount).alias("discount_amount"),
        money(total).alias("total_amount"),
    )
    t = F.col("total_amount")
    return priced.withColumns({
        "is_high_value": F.when(t.isNotNull(), t > HIGH_VALUE_ABOVE),
        "order_size": F.when(t > LARGE_ABOVE, F.lit("large")).when(t > MEDIUM_ABOVE, F.lit("medium"))
        .when(t.isNotNull(), F.lit("small")),
    })


def daily_sales(priced: DataFrame) -> DataFrame:
    """Per UTC order day: orders, revenue, mean order, items, discounts and high-value share."""
    agg = priced.groupBy(utc_date("order_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.sum("total_amount")).alias("total_revenue"),
        mean_money("total_amount").alias("avg_order_value"),
        F.sum("quantity").cast("long").alias("total_items"),
        money(F.sum("discount_amount")).alias("total_discounts"),
        F.count(F.when(F.col("is_high_value"), F.lit(1))).alias("high_value_orders"),
    )
    rate = F.round(F.col("high_value_orders").cast("decimal(20,0)") * 100 / F.col("total_orders"), 1)
    return agg.withColumn("high_value_rate", rate.cast("decimal(5,1)"))


def customer_analytics(priced: DataFrame, as_of) -> DataFrame:
    """Per customer: orders, spend, items, first and last order, recency, frequency, tier, activity."""
    as_of_d = F.lit(as_of).cast("date")
    agg = priced.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.sum("total_amount")).alias("total_spent"),
        mean_money("total_amount").alias("avg_order_value"),
        F.sum("quantity").cast("long").alias("total_items"),
        utc_date(F.min("order_date")).alias("first_order_date"),
        utc_date(F.max("order_date")).alias("last_order_date"),
    )
    since_first = F.datediff(as_of_d, F.col("first_order_date"))
    since_last = F.datediff(as_of_d, F.col("last_order_date"))
    spent = F.col("total_spent")
    frequency = F.round(
        F.col("total_orders").cast("decimal(20,0)") * 30 / F.greatest(F.col("days_since_first_order"), F.lit(1)), 2)
    return (
        agg.withColumns({"days_since_first_order": since_first, "days_since_last_order": since_last})
        .withColumns({
            "customer_lifetime_value": spent,
            "order_frequency": frequency.cast("decimal(18,2)"),
            "customer_tier": F.when(spent > VIP_ABOVE, F.lit("VIP"))
            .when(spent > PREMIUM_ABOVE, F.lit("Premium")).otherwise(F.lit("Regular")),
            "is_active": F.col("days_since_last_order") <= ACTIVE_WITHIN_DAYS,
        })
        .select("customer_id", "total_orders", "total_spent", "avg_order_value", "total_items",
                "first_order_date", "last_order_date", "days_since_first_order",
                "days_since_last_order", "customer_lifetime_value", "order_frequency",
                "customer_tier", "is_active")
    )


def tier_summary(customers: DataFrame) -> DataFrame:
    """Customers and mean spend per tier, highest mean first."""
    return (
        customers.groupBy("customer_tier")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg(F.col("total_spent").cast("double")).alias("avg_spent"))
        .orderBy(F.col("avg_spent").desc_nulls_last())
    )


def revenue_totals(priced: DataFrame) -> DataFrame:
    """Orders, revenue and revenue per order over all priced order lines."""
    agg = priced.agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_revenue"))
    return agg.select(
        "orders", money(F.col("_revenue")).alias("revenue"),
        money(F.try_divide(F.col("_revenue"), F.col("orders"))).alias("avg_order_value"),
    )


def top_customers(customers: DataFrame, k: int = 3) -> DataFrame:
    """The highest spenders, ties broken by customer id."""
    return (
        customers.orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "total_spent", "total_orders", "customer_tier")
    )


def sensor_status_counts(readings: DataFrame) -> DataFrame:
    """Readings per status (NULL a value of its own), redelivered copies included."""
    return readings.groupBy("status").agg(F.count(F.lit(1)).alias("readings")) \
        .orderBy(F.col("readings").desc())
