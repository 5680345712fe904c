"""A short-circuit cascade of quality rules, using only built-in expressions.

A document is rejected by the first rule it violates, and later rules are not evaluated for it.
Rules are profiled on a sample and ordered by rejections per unit of cost. The sample affects only
that order, never whether a document is kept.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, isnull, lit, when

from playtrail.llm.corpus import read_table
from playtrail.llm.measures import METRICS, compute_metrics
from playtrail.llm.rows import once, pack_rows, unpack_rows
from playtrail.llm.text import text_or_empty
from playtrail.sources.scratch import materialize

# Looks up one of the `METRICS` by name for the current document.
MetricGetter = Callable[[str], Column]

_TIMING_RUNS = 2
# Cost floor for rules too fast to time, as a fraction of the time taken to read the sample.
_MIN_COST = 0.01


class Rule(NamedTuple):
    """A named rejection predicate. A null result does not reject the document."""

    name: str
    rejects: Callable[[MetricGetter], Column]


class CascadeStep(NamedTuple):
    """A rule, its runtime on the sample, and the fraction it rejects after earlier rules."""

    rule: Rule
    seconds: float
    rejected_share: float


def max_ratio_rule(
    name: str, numerator: str, max_percent: int, denominator: str
) -> Rule:
    """Build a rule rejecting documents whose `numerator` exceeds `max_percent` of `denominator`."""
    return Rule(
        name,
        lambda get_metric: 100 * get_metric(numerator)
        > max_percent * get_metric(denominator),
    )


BASE_RULES = (
    Rule("too_short", lambda get_metric: get_metric("n_words") < 20),
    max_ratio_rule("repeated_passages", "n_repeat_words", 30, "n_words"),
)
RULES = (
    *BASE_RULES,
    max_ratio_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
    max_ratio_rule("few_different_words", "n_words", 500, "n_distinct_words"),
    max_ratio_rule("overlong_words", "word_chars", 2000, "n_words"),
    max_ratio_rule("symbols", "n_symbols", 25, "n_words"),
    max_ratio_rule("shouting", "n_capitals", 50, "word_chars"),
    max_ratio_rule("mostly_digits", "n_digits", 50, "word_chars"),
    max_ratio_rule("garbled", "n_garbled", 1, "word_chars"),
)


def _violates_rule(rule: Rule, output_metrics: Sequence[str]) -> Column:
    """Build a rule's predicate, reusing metrics in `known` and computing the rest from `text`."""

    def get_metric(name: str) -> Column:
        if name in output_metrics:
            return col("known")[name]
        return METRICS[name](col("text")).cast("bigint")

    return rule.rejects(get_metric)


def _time_expression(sample: DataFrame, expr: Column) -> float:
    """Return the fastest time, in seconds, to evaluate `expr` over the whole sample."""
    # Always read both columns so that the read time cancels out against the baseline.
    writer = sample.select("text", "known", expr).write.format("noop").mode("append")
    timings = []
    for _ in range(_TIMING_RUNS):
        start = time.perf_counter()
        writer.save()
        timings.append(time.perf_counter() - start)
    return min(timings)


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    violation_counts: dict[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily by how many of the remaining documents they reject per second.

    `violation_counts` maps per-rule violation flags to document counts. Ties go to the cheaper rule.
    """
    total = max(sum(violation_counts.values()), 1)
    remaining = list(range(len(rules)))
    steps = []
    while remaining:
        gains = {
            i: sum(count for flags, count in violation_counts.items() if flags[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (gains[i] / seconds[i], -seconds[i]))
        steps.append(CascadeStep(rules[best], seconds[best], gains[best] / total))
        remaining.remove(best)
        violation_counts = {
            flags: count for flags, count in violation_counts.items() if not flags[best]
        }
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    output_metrics: Sequence[str] = ("n_words",),
    sample_rows: int = 1000,
) -> list[CascadeStep]:
    """Profile the rules on up to `sample_rows` random documents and choose their order.

    `output_metrics` must not be empty. They add no cost, since `apply_cascade` always computes them.
    """
    texts = docs.select(text_or_empty().alias("text"))
    texts = texts.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0).limit(
        sample_rows
    )
    sample = materialize(
        texts.withColumn("known", compute_metrics(col("text"), output_metrics)),
        "sample",
    )
    conditions = [_violates_rule(rule, output_metrics) for rule in rules]
    violation_counts = sample.groupBy(array(*conditions)).count().collect()
    baseline = _time_expression(sample, lit(False))
    min_seconds = _MIN_COST * baseline
    seconds = [
        max(_time_expression(sample, condition) - baseline, min_seconds)
        for condition in conditions
    ]
    return order_rules(
        rules, seconds, {tuple(flags): count for flags, count in violation_counts}
    )


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    output_metrics: Sequence[str] = ("n_words",),
) -> DataFrame:
    """Add the `output_metrics`, `rejected_by` (the first violated rule, or null) and `kept`.

    Other metrics are computed only for documents that reach a rule that needs them. All metrics
    are 0 for null or empty text, so the default rules reject it as too short.
    """
    reason = when(lit(False), lit(None).cast("string"))
    for step in cascade:
        reason = reason.when(_violates_rule(step.rule, output_metrics), step.rule.name)
    packed = pack_rows(
        docs,
        text=text_or_empty(),
        known=once(compute_metrics(text_or_empty(), output_metrics)),
    )
    return unpack_rows(
        packed.withColumn("reason", reason),
        **{name: col("known")[name] for name in output_metrics},
        rejected_by=col("reason"),
        kept=isnull("reason"),
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails a base rule, and whether it is kept."""
    docs = read_table(spark, data_dir)
    output_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_cascade(
        docs, plan_cascade(docs, RULES, output_metrics), output_metrics
    )
    base_failed = greatest(*(rule.rejects(col) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id", *output_metrics, base_failed.alias("base_failed"), "kept"
    )
