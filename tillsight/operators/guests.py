"""What guests are worth and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = {"recency": "last_order_date", "frequency": "orders_count", "spend": "total_spent"}
# Distinct values are put in order within stretches of this width, so that no task orders all of them.
STRETCH = 1_000


def guest_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(customer_id, last_order_date, orders_count, total_spent) over orders that have a time, a guest and lines.

    Lines are summed per order before the join.  A repeated order row counts
    its lines again, but not as another order.
    """
    per_order = (lines.where("order_id is not null").groupBy("order_id")
                 .agg(F.sum(F.col("quantity") * F.col("item_price")).alias("total")))
    placed = orders.where("order_timestamp is not null and customer_id is not null")
    # One row per guest and order first, so that an account with very many orders is reduced in many tasks.
    return (placed.join(per_order, "order_id").groupBy("customer_id", "order_id")
            .agg(F.max("order_timestamp").alias("last"), F.sum("total").alias("total"))
            .groupBy("customer_id")
            .agg(F.to_date(F.max("last")).alias("last_order_date"), F.count("*").alias("orders_count"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(31,2)").alias("total_spent")))


def score_guests(guests: DataFrame) -> DataFrame:
    """Add scores from 1 to 5 for recency, frequency and spend.

    With N guests of whom L have a strictly lower value, a score is 1 plus the
    whole part of 5 L / N, so equal values share it.  ``guests`` is read twice:
    once for the four limits between the scores, which are exact, and once to
    compare every guest with them.
    """
    number = {
        "recency": F.datediff("last_order_date", F.lit("1970-01-01").cast("date")),
        "frequency": F.col("orders_count"),
        "spend": F.col("total_spent") * 100,
    }
    values = (guests.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), n.cast("decimal(38,0)").alias("value")) for m, n in number.items()])))
        .groupBy("measure", "value").agg(F.count("*").alias("n"))
        .withColumn("stretch", F.floor(F.col("value") / STRETCH)))
    up_to = Window.partitionBy("measure").orderBy("stretch")
    stretches = (values.groupBy("measure", "stretch").agg(F.sum("n").alias("own"))
                 .select("measure", "stretch", (F.sum("own").over(up_to) - F.col("own")).alias("before"),
                         F.sum("own").over(Window.partitionBy("measure")).alias("all")))
    within = Window.partitionBy("measure", "stretch").orderBy("value")
    reached = values.join(stretches, ["measure", "stretch"]).withColumn("reached", F.col("before") + F.sum("n").over(within))
    # A value scores more than k where the values below it are k fifths of all or more.
    limits = reached.groupBy().agg(*[
        F.min(F.when((F.col("measure") == m) & (F.col("reached") * 5 >= F.col("all") * k), F.col("value"))).alias(f"_{m}_{k}")
        for m in MEASURES for k in range(1, 5)])
    scored = guests.join(F.broadcast(limits))
    scores = [(1 + sum((number[m] > F.col(f"_{m}_{k}")).cast("int") for k in range(1, 5))).cast("int").alias(f"{m}_score")
              for m in MEASURES]
    return scored.select("customer_id", *MEASURES.values(), *scores)


def guest_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many guests of each first month order again in later months.

    Returns (cohort_month, months_since, active_guests, cohort_guests, retention).
    Orders without a time, a guest or lines do not count.
    """
    placed = (orders.where("order_timestamp is not null and customer_id is not null")
              .join(lines.select("order_id"), "order_id", "left_semi"))
    month = F.year("order_timestamp") * 12 + F.month("order_timestamp") - 1
    months = placed.select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (months.select(first.alias("first"), (F.col("month") - first).alias("months_since"))
              .groupBy("first", "months_since").agg(F.count("*").alias("active_guests")))
    cohort = F.max("active_guests").over(Window.partitionBy("first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.select(name.alias("cohort_month"), "months_since", "active_guests", cohort.alias("cohort_guests"),
                         (F.col("active_guests") / cohort).alias("retention"))
