"""Guest records: which belong to one person, and which must be erased."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import parse_timestamp_text, strip_whitespace
from tillsight.operators.components import components
from tillsight.session import Workspace

PHONE_DIGITS = 10  # the last digits of a phone number, which don't depend on how its prefix is written


def _contacts(guests: DataFrame) -> DataFrame:
    """(customer_id, contact): each usable email and phone number of each record, in one form."""
    email = F.lower(strip_whitespace("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return guests.select("customer_id", F.explode(F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))),
    )).alias("contact")).where("contact is not null")


def guest_identities(guests: DataFrame, space: Workspace) -> DataFrame:
    """(customer_id, person_id, record_count): records that share an email or phone number, over any number of steps.

    Each contact ties its records to the smallest of them, which keeps two
    links a record at most where a shared number would give every pair.
    """
    contacts = space.keep(_contacts(guests))
    first = space.keep(contacts.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"))
    links = contacts.join(first, "contact").select(F.col("customer_id").alias("a"), "b")
    persons = space.keep(components(links, space))
    records = space.keep(guests.select("customer_id").join(persons, F.col("customer_id") == F.col("node"), "left")
                         .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = space.keep(records.groupBy("person_id").agg(F.count("*").alias("record_count")))
    return records.join(sizes, "person_id").select("customer_id", "person_id", "record_count")


def absent_guests(guests: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """(customer_id, last_seen, orders_kept) of guests last seen over ``days`` days before the latest order.

    A guest is seen when they sign up and whenever they order, whatever the
    order's status; guests without any known time are not absent.  ``orders``
    are raw, with order_timestamp as text.
    """
    times = orders.select("customer_id", "order_id", parse_timestamp_text("order_timestamp").alias("seen"))
    signed_up = guests.select("customer_id", F.lit(None).cast("bigint").alias("order_id"), F.col("created_at").alias("seen"),
                              F.lit(True).alias("is_guest"))
    latest = times.agg(F.max("seen").alias("latest"))
    return (signed_up.unionByName(times.withColumn("is_guest", F.lit(False))).where("customer_id is not null")
            .groupBy("customer_id")
            .agg(F.max("seen").alias("last_seen"), F.count_distinct("order_id").alias("orders_kept"),
                 F.max("is_guest").alias("is_guest"))
            .join(F.broadcast(latest))  # one row
            .where(F.col("is_guest") & (F.col("last_seen") < F.col("latest") - F.make_dt_interval(F.lit(days))))
            .select("customer_id", "last_seen", "orders_kept"))


def without_guests(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """``orders`` with a null customer_id where that guest is in ``erased``; everything else stays."""
    gone = erased.select(F.col("customer_id").alias("_gone"))
    return (orders.join(gone, F.col("customer_id") == F.col("_gone"), "left")
            .withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).drop("_gone"))
