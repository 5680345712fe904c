import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true

from playtrail.llm.quality_model import (
    fit_rule_ensemble,
    run_quality_scores,
    score_quality,
)
from playtrail.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
    run_quality_rules,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
    write_documents,
    write_table,
)
from tests.support import make_df, sort_nulls_last, physical_plan, rows, values

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}

# Text corruption functions, keyed by the quality rule each should trigger.
TEXT_CORRUPTIONS = {
    "symbols": lambda text: text.replace(" ", "## "),
    "shouting": str.upper,
    "few_different_words": lambda text: " ".join(
        word for word in text.split() for _ in range(6)
    ),
}


def make_labelled_texts():
    """Return (doc_id, text, quality) rows, with every fourth text corrupted and labelled 0."""
    corruptions = list(TEXT_CORRUPTIONS.values())
    texts = ((n, generate_text(n, 30 + n % 70)) for n in range(400))
    return [
        (n, text, 1) if n % 4 else (n, corruptions[n % 3](text), 0) for n, text in texts
    ]


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def as_cascade(rules):
    return [CascadeStep(rule, 1.0, 0.0) for rule in rules]


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b\t", "<é😀> ", "\r\n", " \n"]
    corpus = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    corpus += [(200 + n, "a " * n) for n in (7, 8, 9, 50_000)] + make_edge_case_rows()
    report = run_quality_rules(spark, write_documents(tmp_path, corpus))
    actual = rows(report)
    assert [row[:-1] for row in actual] == sort_nulls_last(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, *_ in corpus
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    assert not re.search("Python|Arrow|Exchange", physical_plan(report))


def test_cascade_result_is_independent_of_rule_order(spark):
    text = generate_text(1, 60)
    corrupted_rows = [
        (n, corrupt(text)) for n, corrupt in enumerate(TEXT_CORRUPTIONS.values())
    ]
    docs = with_conflicting_columns(
        documents(spark, [*corrupted_rows, (8, None), (9, text)])
    )
    reasons = [*enumerate(TEXT_CORRUPTIONS), (8, "too_short"), (9, None)]
    for rules in (RULES, RULES[::-1]):
        actual = rows(
            apply_cascade(docs, as_cascade(rules)),
            "doc_id",
            "rejected_by",
            "kept",
            "reason",
        )
        assert actual == [(n, reason, reason is None, "mine") for n, reason in reasons]


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metric: assert_true(metric("n_digits") == 0).isNotNull()
    )
    result = apply_cascade(
        documents(spark, [(1, "42"), (2, generate_text(2, 30))]),
        as_cascade([RULES[0], raising_rule]),
    )
    assert rows(result, "rejected_by", "kept") == [("too_short", False), (None, True)]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    slow, fast, redundant, rare = rules = [Rule(name, None) for name in "abcd"]
    outcome_counts = {
        (1, 1, 1, 0): 40,
        (1, 0, 0, 0): 20,
        (0, 0, 0, 1): 5,
        (0, 0, 0, 0): 35,
    }
    steps = order_rules(rules, [10, 1, 2, 1], outcome_counts)
    assert steps == [
        (fast, 1, 0.4),
        (rare, 1, 0.05),
        (slow, 10, 0.2),
        (redundant, 2, 0),
    ]


def test_planner_puts_only_rejecting_rule_first(spark):
    docs = documents(spark, [(n, generate_text(n, 40).upper()) for n in range(50)])
    first, *others = plan_cascade(docs, RULES[-4:], sample_rows=20)
    assert (first.rule.name, first.rejected_share, len(others)) == ("shouting", 1, 3)


def test_predicts_held_out_quality_despite_incorrect_labels(spark, tmp_path):
    expected = {
        n: label
        for n, _, label in make_labelled_texts()
        if zlib.crc32(str(n).encode()) % 5 == 0
    }
    labels = [
        (n, 1 - label if n in expected else label)
        for n, _, label in make_labelled_texts()
    ]
    write_table(
        tmp_path, "labels", LABEL_COLUMNS, labels + [(1, None), (None, 0), (907, 1)] * 2
    )
    corpus = [row[:2] for row in make_labelled_texts()] + make_edge_case_rows()
    report = run_quality_scores(spark, write_documents(tmp_path, corpus))
    scored = report.collect()
    assert len(scored) == len(corpus)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    predicted = {row.doc_id: row.predicted for row in scored if row.held_out}
    assert sum(predicted[n] == label for n, label in expected.items()) >= 0.95 * len(
        expected
    )
    assert not re.search("Python|UDF|Exchange", physical_plan(report))


def test_lasso_produces_sparse_rule_ensemble(spark):
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in make_labelled_texts()])
    )
    labels = make_df(spark, LABEL_COLUMNS, [row[::2] for row in make_labelled_texts()])
    dense, sparse = (
        fit_rule_ensemble(docs, labels, 300, lasso=lasso) for lasso in (0.0, 0.05)
    )
    assert 0 < len(sparse.weights) < len(dense.weights) / 3
    (_, corrupted_score), (_, clean_score) = rows(
        score_quality(docs, sparse), "doc_id", "score"
    )[:2]
    assert corrupted_score < 0.5 < clean_score


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_mean_without_both_classes(spark, labels, score):
    docs = documents(spark, [(1, "text"), (2, None)])
    model = fit_rule_ensemble(docs, make_df(spark, LABEL_COLUMNS, labels))
    assert values(score_quality(docs, model), "score") == pytest.approx([score] * 2)


@pytest.mark.parametrize("job", [run_quality_rules, run_quality_scores])
def test_empty_input_returns_empty_report(spark, tmp_path, job):
    write_table(tmp_path, "labels", LABEL_COLUMNS, [(1, 1)])
    assert rows(job(spark, write_documents(tmp_path, []))) == []
