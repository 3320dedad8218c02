"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, each path from a root to a node
becomes a rule (a conjunction of limits on the statistics), and a logistic
regression with an L1 penalty gives most rules no weight. The few that remain
are compiled into one Spark column expression, so scoring a corpus is a plain
projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlog.llm.quality_rules import SPACES, let, words_of
from visitlog.runtime import materialize

#: At most this many labelled documents take part in fitting.
SAMPLE_ROWS = 20_000


def text_statistics(text: Column) -> Column:
    """A struct of the statistics that rules may test; all are 0 for an empty text."""
    size = F.greatest(F.char_length(text), F.lit(1))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def of_words(words: Column) -> Column:
        count = F.greatest(F.size(words), F.lit(1))
        return F.struct(
            F.size(words).cast("double").alias("words"),
            (F.size(F.array_distinct(words)) / count).alias("distinct_share"),
            (F.char_length(F.translate(text, SPACES, "")) / count).alias("word_length"),
        )

    def of_lines(lines: Column) -> Column:
        return F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))

    return F.struct(
        let(words_of(text), of_words).alias("by_word"),
        let(filled, of_lines).alias("distinct_lines"),
        (F.regexp_count(text, F.lit(r"\p{Lu}")) / size).alias("capital_share"),
        ((F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>!", ""))) / size).alias("symbol_share"),
        ((F.char_length(text) - F.char_length(F.translate(text, "0123456789", ""))) / size).alias("digit_share"),
        ((F.char_length(text) - F.char_length(F.translate(text, ".,;:?\"'()-", ""))) / size).alias("punctuation_share"),
    )


STATISTICS = [
    "by_word.words",
    "by_word.distinct_share",
    "by_word.word_length",
    "distinct_lines",
    "capital_share",
    "symbol_share",
    "digit_share",
    "punctuation_share",
]

Condition = tuple[int, str, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; a rule holds where all its conditions do."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        """The probability of label 1 as an expression over the named statistics struct."""
        terms = (F.when(_holds(rule, statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules)
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def _holds(rule: tuple[Condition, ...], statistics: str) -> Column:
    tests = []
    for feature, sign, limit in rule:
        value = F.col(f"{statistics}.{STATISTICS[feature]}")
        tests.append(value <= limit if sign == "<=" else value > limit)
    return reduce(lambda a, b: a & b, tests)


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every distinct path below a root in a tree model's printed description."""
    found: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        test = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line)
        if test:
            depth = len(test[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(test[2]), test[3], float(test[4])))]
            found[tuple(condition for _, condition in path)] = None
    return list(found)


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit an ensemble to ``examples`` with columns ``statistics`` and ``label``.

    Without examples of both labels there is nothing to tell apart; the score
    is then the smoothed share of label 1 for every text.
    """
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    positive, total = counts.get(1.0, 0), sum(counts.values())
    if positive in (0, total):
        share = (positive + 1) / (total + 2)
        return RuleEnsemble((), float(_logit(share)))
    flat = examples.select("label", *(F.col(f"statistics.{name}").alias(f"s{i}") for i, name in enumerate(STATISTICS)))
    inputs = VectorAssembler(inputCols=[f"s{i}" for i in range(len(STATISTICS))], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="all", subsamplingRate=0.7)
    rules = tree_rules(forest.fit(inputs.transform(flat)).toDebugString)
    if not rules:
        return RuleEnsemble((), float(_logit(positive / total)))
    held = examples.select("label", *(_holds(rule, "statistics").cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    tested = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(tested)
    weights = model.coefficients.toArray()
    return RuleEnsemble(tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w), float(model.intercept))


def _logit(share: float) -> float:
    import math

    return math.log(share / (1 - share))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with a ``score`` column: the probability that a text is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either
    are ignored. The rules are fitted to at most ``sample_rows`` labelled
    documents, chosen by a hash of their id, and then score every document. Only
    the text is an input of the score: null and empty texts get the score of a
    text with all statistics 0. All columns and rows are kept, repeated rows
    too; a column already named ``score`` is replaced. An empty table gives an
    empty result.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", text_statistics(text).alias("statistics"))
    ensemble = fit_rules(materialize(examples))
    kept = [c for c in docs.columns if c != "score"]
    rows = docs.select(F.struct(*kept).alias("row"), text_statistics(text).alias("statistics"))
    return rows.select("row.*", ensemble.score("statistics").alias("score"))
