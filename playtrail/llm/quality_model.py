"""Interpretable quality scoring with a sparse rule ensemble (Friedman and Popescu, 2008).

A forest of shallow trees is trained on features of labelled texts, and the path to each node
becomes a rule. A lasso logistic regression selects and weights a few of the rules. Scoring a
corpus is then a single column expression, with no model to distribute and no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count_if, exp, expr

from playtrail.functions.evaluation import evaluate_once
from playtrail.llm.corpus import is_for_training, is_held_out, read_table
from playtrail.llm.measures import compute_metrics, ratio
from playtrail.llm.rows import draw, once, pack_rows, record, unpack_rows
from playtrail.llm.text import text_or_empty
from playtrail.llm.trees import Split, Tree, read_tree
from playtrail.sources.scratch import materialize

# Each feature is either a single metric or a (numerator, denominator) ratio of metrics.
FEATURES = {
    "words": ("n_words",),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


class Condition(NamedTuple):
    """A comparison of a feature with a threshold, using `<=` or `>`."""

    statistic: str
    comparison: str
    threshold: float


# A rule matches when all of its conditions are true.
Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    """Render a rule as a Spark SQL predicate over the feature columns."""
    return " AND ".join(
        f"{name} {comparison} {threshold!r}D" for name, comparison, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def statistics(self) -> list[str]:
        """Return the names of the features used by the rules."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def score(self) -> Column:
        """Compute the probability of good quality from the feature columns."""
        terms = (
            f"if({rule_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def _compute_features(names: Sequence[str]) -> Column:
    """Return a struct of the named text features, computing each metric only once."""

    def derive_features(metrics: Column) -> Column:
        counts = {
            name: [metrics[metric] for metric in FEATURES[name]] for name in names
        }
        return record(**{name: ratio(*terms) for name, terms in counts.items()})

    metric_names = sorted({metric for name in names for metric in FEATURES[name]})
    return evaluate_once(
        compute_metrics(text_or_empty(), metric_names), derive_features
    )


def _extract_rules(tree: Tree, path: Rule = ()) -> Iterator[Rule]:
    """Yield the path to each node as a rule, dropping conditions made redundant by later ones."""
    if isinstance(tree, Split):
        for comparison, child in (("<=", tree.at_most), (">", tree.above)):
            condition = Condition(
                list(FEATURES)[tree.feature], comparison, tree.threshold
            )
            rule = tuple(
                sorted(
                    [condition, *(prev for prev in path if prev[:2] != condition[:2])]
                )
            )
            yield rule
            yield from _extract_rules(child, rule)


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample up to `sample_rows` rows with all features and a `label`, in deterministic order."""
    sort_keys = draw("doc_id"), "doc_id", "label"
    non_null_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).dropna()
    sampled_labels = (
        non_null_labels.filter(col("label").isin(0, 1))
        .orderBy(*sort_keys)
        .limit(sample_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = labelled.select(
        "doc_id", "label", once(_compute_features([*FEATURES])).alias("of")
    )
    return materialize(
        features.orderBy(*sort_keys, "of").limit(sample_rows), "labelled"
    ).select("label", "of.*")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    num_trees: int = 24,
    max_depth: int = 3,
    lasso: float = 0.003,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to `sample_rows` documents whose `quality` in `labels` is 0 or 1.

    Other labels, and labels with no matching document, are ignored; duplicates count each time.
    With a single class or no labels, the model has no rules and predicts the smoothed label mean.
    A larger `lasso` penalty selects fewer rules.
    """
    train = _sample_training_rows(docs, labels, sample_rows)
    num_positive, num_negative = train.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    rules = []
    if num_positive and num_negative:
        forest = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=2,
            seed=0,
        ).fit(train.withColumn("features", array_to_vector(array(*FEATURES))))
        rules = sorted(
            {rule for tree in forest.trees for rule in _extract_rules(read_tree(tree))}
        )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})

    indicators = expr(f"array({', '.join(map(rule_sql, rules))})").cast("array<double>")
    regression = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=80)
    model = regression.fit(
        train.select("label", array_to_vector(indicators).alias("features"))
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` between 0 and 1. Null or empty text is scored with all features set to 0."""
    packed = pack_rows(
        docs, of=once(_compute_features(model.statistics() or ["words"]))
    )
    return unpack_rows(packed.select("row", "of.*"), score=model.score())


def run_quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = score_quality(
        docs, fit_rule_ensemble(docs, labels.filter(is_for_training()))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
