"""Row-by-row acceptance under the warehouse constraints, decided for whole tables at once.

A database takes rows one after another and refuses those that break a
constraint.  The same decisions follow from a few joins: rules about one row and about
parents are settled first, and rows that compete for a unique value are
settled in rounds, each of which takes every row that no earlier open row
stands in the way of.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.integrity import FOREIGN_KEY_RULES, UNIQUE_RULES, duplicated_keys, orphan_keys, row_rules
from tillsight.session import Workspace

_PLACE, _RULES = "_place", "rules"


@dataclass(frozen=True)
class Judged:
    """A table's sound rows, and its refused rows with the names of the ``rules`` that they break."""

    accepted: DataFrame
    refused: DataFrame


def first_come(rows: DataFrame, columns: Sequence[str], space: Workspace) -> DataFrame:
    """The rows (``_place`` and ``columns``) that get in when an earlier one that got in keeps out all of equal value.

    Null values keep nobody out.  With one column, the first row of each value
    gets in.  With more, a row that is kept out frees its other values, so
    the rest is decided in rounds until no row is open; a chain of
    rows that hinge on each other takes a round for every second one.
    """
    accepted, waiting = None, rows.select(_PLACE, *columns)
    while True:
        marked, leads = waiting, F.lit(True)
        for c in columns:
            first = waiting.where(F.col(c).isNotNull()).groupBy(c).agg(F.min(_PLACE).alias(f"_first_{c}"))
            marked = marked.join(first, c, "left")
            leads = leads & F.coalesce(F.col(f"_first_{c}") == F.col(_PLACE), F.lit(True))
        marked = marked.select(_PLACE, *columns, leads.alias("_leads"))
        if len(columns) == 1:
            return marked.where("_leads").drop("_leads")
        marked = space.keep(marked)
        taken = marked.where("_leads").drop("_leads")
        accepted = taken if accepted is None else accepted.unionByName(taken)
        waiting = marked.where("not _leads").drop("_leads")
        for c in columns:
            waiting = waiting.join(taken.select(c), c, "left_anti")
        waiting = space.keep(waiting.select(_PLACE, *columns))
        if waiting.isEmpty():
            return accepted


def judge(table: str, rows: DataFrame, position: str, parents: Mapping[str, DataFrame], space: Workspace) -> Judged:
    """Take the rows of ``table`` in the order of ``position`` and refuse those that break a rule.

    ``parents`` holds the accepted rows of the tables that were judged before.  A
    reference to a refused parent is broken, so refusals pass down.  A rule of
    uniqueness is broken by a row that an accepted one precedes with the same
    value, compared exactly.  Both results keep all columns but ``position``.
    """
    names = F.filter(F.array(*[F.when(r.broken, F.lit(r.rule)) for r in row_rules(table)]).cast("array<string>"),
                     lambda rule: rule.isNotNull())
    marked = rows.withColumnRenamed(position, _PLACE).withColumn(_RULES, names)
    for child, column, parent, key in FOREIGN_KEY_RULES:
        if child == table and parent in parents:
            orphans = orphan_keys(rows, column, parents[parent], key).select(F.col(column).alias("_orphan"))
            broken = F.when(F.col("_orphan").isNotNull(), F.array(F.lit(f"fk:{column}->{parent}"))).otherwise(F.array())
            marked = (marked.join(orphans, F.col(column) == F.col("_orphan"), "left")
                      .withColumn(_RULES, F.concat(_RULES, broken)).drop("_orphan"))
    marked = space.keep(marked)

    # Only rows that share a value with another one can break a rule of uniqueness.
    columns = UNIQUE_RULES.get(table, ())
    contested = None
    for c in columns:
        sharing = marked.join(duplicated_keys(marked, c).select(c), c, "left_semi").select(_PLACE, *columns, _RULES)
        contested = sharing if contested is None else contested.unionByName(sharing)
    if contested is not None:
        contested = space.keep(contested.dropDuplicates([_PLACE]))
        taken = space.keep(first_come(contested.where(F.size(_RULES) == 0), columns, space))
        repeats, found = contested.select(_PLACE, *columns), F.array().cast("array<string>")
        for c in columns:
            holder = taken.where(F.col(c).isNotNull()).select(c, F.col(_PLACE).alias(f"_held_{c}"))
            repeats = repeats.join(holder, c, "left")
            found = F.concat(found, F.when(F.col(f"_held_{c}") < F.col(_PLACE), F.array(F.lit(f"unique:{c}"))).otherwise(F.array()))
        repeats = space.keep(repeats.select(_PLACE, found.alias("_repeats")).where(F.size("_repeats") > 0))
        marked = marked.join(repeats, _PLACE, "left").withColumn(
            _RULES, F.concat(_RULES, F.coalesce("_repeats", F.array().cast("array<string>")))).drop("_repeats")
    return Judged(marked.where(F.size(_RULES) == 0).drop(_PLACE, _RULES), marked.where(F.size(_RULES) > 0).drop(_PLACE))
