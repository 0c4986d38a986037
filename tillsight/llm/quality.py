"""Text quality from a sparse ensemble of rules over statistics, compiled to Spark columns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import Workspace


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text that tell prose from junk; an empty or null text has zeros."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    return {
        "log_chars": F.log10(chars.cast("double")),
        "word_length": chars / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(n_words.cast("double")),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit(r"\p{N}")) / chars,
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / chars,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a conjunction of (statistic, '<=' or '>', threshold)."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, statistics: dict[str, Column]) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    out = F.lit(True)
    for name, sign, threshold in rule:
        out = out & (statistics[name] <= threshold if sign == "<=" else statistics[name] > threshold)
    return out


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The path to every node of the trees in a forest's printed form, without repeated conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif "Tree" in line:
            path = []
    return rules


def fit_rules(rows: DataFrame, names: list[str], label_col: str = "label", *, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 3) -> RuleModel:
    """Grow a small forest over the statistics, and keep the rules on its paths that a lasso gives a weight."""
    counts = {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        # Nothing to tell apart: every text gets the only label seen, or an even chance.
        return RuleModel((), (), {0: -10.0, 1: 10.0}.get(next(iter(counts), None), 0.0))
    assembled = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol=label_col, numTrees=trees, maxDepth=depth,
                                    seed=seed).fit(assembled)
    rules = sorted(tree_rules(forest.toDebugString, names))
    columns = {name: F.col(name) for name in names}
    held = rows.select(F.col(label_col), F.array(*[_holds(r, columns).cast("double") for r in rules]).alias("rules"))
    lasso = LogisticRegression(featuresCol="rules", labelCol=label_col, elasticNetParam=1.0, regParam=penalty,
                               standardization=False).fit(held.withColumn("rules", array_to_vector("rules")))
    used = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(tuple(r for r, _ in used), tuple(w for _, w in used), float(lasso.intercept))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", *, sample_rows: int = 20_000, **options) -> RuleModel:
    """Learn rules from up to ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Labels other than 0 and 1, and documents without a label, are not used.
    """
    drawn = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "label").limit(sample_rows))
    with Workspace(docs.sparkSession) as space:
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(space.keep(drawn), "id")
        statistics = text_statistics(F.col("text"))
        rows = space.keep(texts.select("label", *[c.alias(n) for n, c in statistics.items()]))
        return fit_rules(rows, list(statistics), **options)


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the model's probability that a text is good; null and empty texts get one too.

    All columns of ``docs`` are kept; one named ``score_col`` is replaced.
    """
    names = {n: f"_statistic_{n}" for n in text_statistics(F.lit(""))}
    statistics = text_statistics(F.col(text_col))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != score_col]
    measured = docs.select(*columns, *[c.alias(names[n]) for n, c in statistics.items()])
    return measured.select(*columns, model.score({n: F.col(c) for n, c in names.items()}).alias(score_col))
