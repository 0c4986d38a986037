"""URL filters: allow and block rules matched by a sorted sweep over canonical keys."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks among which the urls of one host are dealt; each gets that host's rules.
SPREAD = 16


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels from the top down, each with a dot behind it: ``org.example.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read rules and urls in key order, keeping the rules whose interval is still open on a stack."""
    place, active = None, []
    for batch in batches:
        found = []
        for host, part, key, rule, url in zip(*(batch[c] for c in ("zone", "part", "key", "rule", "url"))):
            if (host, part) != place:
                place, active = (host, part), []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if rule is not None:
                active.append((key, rule))
            elif active:
                found.append((url, len(host) + len(active[-1][0]), len(host), active[-1][1]))
        yield pd.DataFrame(found, columns=["url", "length", "host_length", "rule"])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", *, default: str = "allow",
               spread: int = SPREAD) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, by the longest rule that fits its url.

    ``rules`` has (host, path, verdict).  A rule fits its host and all
    subdomains, where the url's path starts with the rule's.  The length of a rule
    is that of its host and path together; of equal ones that with the longer host wins.  Without a fitting
    rule ``rule`` is null and the verdict is ``default``.  Of rules with equal
    host and path, ``block`` wins.  Rules with a null host, path or verdict are
    not used.

    A url takes part once under each of its parent domains.  There a rule's path
    is the start of an interval of keys, so one pass over the sorted keys finds
    the innermost open rule.  The urls of a busy domain are dealt among
    ``spread`` tasks, each with the domain's rules.

    Null urls and those without ``://`` have an empty host and path.  Equal urls
    are judged once.  All columns are kept; those named as the new ones are
    replaced.
    """
    usable = rules.dropna(subset=["host", "path", "verdict"]).select(
        reversed_host(F.col("host")).alias("zone"), F.col("path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    usable = usable.groupBy("zone", "key", "rule").agg(F.max("verdict").alias("verdict"))
    urls = pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    labels = F.split(url_host(F.col("url")), r"\.")
    zones = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(
        F.array_join(F.slice(F.reverse(labels), 1, n), "."), F.lit(".")))
    keys = (urls.select("url", url_path(F.col("url")).alias("key"), F.explode(zones).alias("zone"))
            .join(usable.select("zone").distinct(), "zone", "left_semi"))
    part = F.pmod(F.xxhash64("url"), F.lit(spread)).cast("int")
    everything = (usable.select("zone", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"), "key",
                                F.struct("rule", "verdict").alias("r"), F.lit(None).cast("string").alias("url"))
                  .union(keys.select("zone", part, "key", F.lit(None), "url")))
    everything = everything.select("zone", "part", "key", F.to_json("r").alias("rule"), "url")
    swept = (everything.repartition("zone", "part").sortWithinPartitions("zone", "part", "key", F.col("url").asc_nulls_first())
             .mapInPandas(_sweep, "url string, length int, host_length int, rule string"))
    best = (swept.groupBy("url").agg(F.max_by("rule", F.struct("length", "host_length")).alias("best"))
            .select("url", F.from_json("best", "rule string, verdict string").alias("best")))
    # The rows are wrapped, so that no column of theirs can clash with those of the rules.
    wrapped = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    url = F.col(f"page.`{url_col}`")
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (wrapped.join(best, url == F.col("url"), "left")
            .select(*kept, url_host(url).alias("host"), url_path(url).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
