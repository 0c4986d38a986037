"""Expected payments and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import strip_whitespace, zero_if_null_sum


def derive_payments(sales: DataFrame) -> DataFrame:
    """One expected payment per order of the orders-lines inner join.

    expected_amount is the order's sum of quantity x item_price (nulls ignored,
    0 when all are null); payment_timestamp its earliest order time.
    """
    return (sales.groupBy("order_id")
            .agg(zero_if_null_sum(F.col("quantity") * F.col("item_price")).alias("expected_amount"),
                 F.min("order_timestamp").alias("payment_timestamp")))


def expected_payments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The same rows as :func:`derive_payments` over the orders-lines inner join, without
    joining rows to rows.

    Every order row of an order_id pairs with every line of it, so the pairs'
    total is (order rows) x (sum of line totals) and their earliest time is the
    orders' earliest time.  Both sides are first reduced to one row per
    order_id (map-side partial aggregation), and only those are joined.
    """
    per_order_lines = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
                       .agg(F.sum(F.col("quantity") * F.col("item_price")).alias("_lines_total")))
    per_order_rows = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
                      .agg(F.count(F.lit(1)).alias("_rows"), F.min("order_timestamp").alias("payment_timestamp")))
    return (per_order_rows.join(per_order_lines, "order_id", "inner")
            .select("order_id",
                    F.coalesce(F.col("_lines_total") * F.col("_rows"), F.lit(0)).cast("decimal(31,2)")
                    .alias("expected_amount"),
                    "payment_timestamp"))


def reconcile_payments(expected: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare payments with expected totals per order_id.

    Both sides are reduced to one row per order_id first (payments with
    partial aggregation), so the full outer join matches unique keys only.
    status: orphan_payment (no expected payment), unpaid (no payment rows),
    matched / short / over by amount; payments that all lack an amount are short.
    """
    paid = (payments.groupBy("order_id")
            .agg(F.sum("payment_amount").cast("decimal(31,2)").alias("paid_amount"),
                 F.count(F.lit(1)).alias("payment_count")))
    e = expected.select("order_id", "expected_amount", F.lit(True).alias("_expected"))
    j = e.join(paid.withColumn("_paid", F.lit(True)), "order_id", "full_outer")
    status = (F.when(F.col("_expected").isNull(), F.lit("orphan_payment"))
              .when(F.col("_paid").isNull(), F.lit("unpaid"))
              .when(F.col("paid_amount").isNull(), F.lit("short"))
              .when(F.col("paid_amount") == F.col("expected_amount"), F.lit("matched"))
              .when(F.col("paid_amount") < F.col("expected_amount"), F.lit("short"))
              .otherwise(F.lit("over")))
    return j.select(
        "order_id",
        F.col("expected_amount").cast("decimal(31,2)").alias("expected_amount"),
        "paid_amount",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        status.alias("status"))


def payment_method_mix(payments: DataFrame, sites: DataFrame) -> DataFrame:
    """Payments and refunds per method and site, with each method's share of the site's takings.

    ``sites`` has one (order_id, location) per order; a payment without one has no
    location.  Methods and locations are compared without surrounding white
    space and in lower case; null is a group of its own.  A negative amount is
    a refund.  The share is null where a site took nothing.
    """
    def tidy(name: str) -> Column:
        return F.lower(strip_whitespace(name)).alias(name)

    refund = F.coalesce(F.col("payment_amount") < 0, F.lit(False))

    def amount(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("payment_amount"))), F.lit(0)).cast("decimal(31,2)")

    mix = (payments.join(sites, "order_id", "left").groupBy(tidy("payment_method"), tidy("location"))
           .agg(F.count_if(~refund).alias("payment_count"), amount(~refund).alias("paid_amount"),
                F.count_if(refund).alias("refund_count"), amount(refund).alias("refunded_amount")))
    taken = F.sum("paid_amount").over(Window.partitionBy("location"))
    share = F.try_divide(F.col("paid_amount").cast("double"), taken.cast("double"))
    return mix.select("payment_method", "location", "payment_count", "paid_amount", share.alias("paid_share"),
                      "refund_count", "refunded_amount")
