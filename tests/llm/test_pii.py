"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import array, col, expr, isnotnull, randn

from playtrail.llm import pii_candidates
from playtrail.llm.pii import detect_pii, fit_detector, redact_spans, run_personal_data
from playtrail.llm.pii_examples import generate_synthetic_examples
from playtrail.llm.trees import read_tree, tree_to_sql
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_nulls_last, physical_plan, rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    pii_df = detect_pii(
        with_conflicting_columns(documents(spark, enumerate(texts))), detector
    )
    return [
        text
        for _, text in rows(pii_df, "doc_id", redact_spans(pii_df.text, pii_df.spans))
    ]


def test_base_spans_match_reference_and_are_always_retained(spark, tmp_path, set_conf):
    # Fail the test if generated code is too large to compile, instead of only logging it.
    set_conf("spark.sql.codegen.fallback", "false")
    fragments = [
        "a@b.c",
        "_d",
        "@",
        "10.0.0.",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    fragments += ["-", ".", " ", " ", "7", "😀", "\n"]
    rng = random.Random(1)
    corpus = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)]
    corpus += [
        (500, "1 " * 30_000),
        (501, "x@y" + ".z" * 30_000),
        (502, "é a@b.co " * 3000),
    ]
    corpus += make_edge_case_rows()
    report = run_personal_data(spark, write_documents(tmp_path, corpus))
    expected, base_by_digest = [], {}
    for doc_id, text, *_ in corpus:
        spans = reference_base_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in BASE_RULES)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest))
        base_by_digest[digest] = spans
    actual = rows(report)
    assert [row[:-1] for row in actual] == sort_nulls_last(expected)
    for *_, digest, spans in actual:
        base_spans = set(base_by_digest[digest])
        assert [
            span for span in spans.split(",") if span in base_spans
        ] == base_by_digest[digest]
    assert not re.search("Python|Arrow|UDF|Exchange", physical_plan(report))


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(
        spark, 1500, first_id=10**6
    ).withColumnRenamed("spans", "true")
    true_spans = set()
    base_spans = set()
    model_spans = set()
    for row in detect_pii(held_out_df, detector).collect():
        true_spans |= {(row.doc_id, *span) for span in row.true}
        for span in row.spans:
            (base_spans if span.base else model_spans).add((row.doc_id, *span[:3]))
    assert len(model_spans & true_spans) >= 0.95 * len(model_spans)
    assert len(model_spans & true_spans) >= 0.9 * len(true_spans - base_spans)


def test_redaction_depends_on_format_and_context(spark, detector):
    cases = {
        "Please call 415-555-0134 today.": "Please call [phone] today.",
        "Your order 415-555-0134 is late.": "Your order 415-555-0134 is late.",
        "😀 mail jo [at] example [dot] org": "😀 mail [email]",
        "SSN 219-09-9999, IBAN GB82 WEST 1234 5698 7654 32.": "SSN [ssn], IBAN [iban].",
        "from 2001:db8::8a2e and a@10.0.0.1!": "from [ip] and [email]!",
        "On 03.04.2021 at 10:45:07, for $1200.50": "On 03.04.2021 at 10:45:07, for $1200.50",
        "": "",
        None: None,
    }
    assert redact_texts(spark, detector, cases) == list(cases.values())


def collect_candidate_spans(spark, texts):
    docs = documents(spark, enumerate(texts))
    spans_by_id = dict(
        docs.select(
            "doc_id", pii_candidates.generate_candidate_spans(docs.text)
        ).collect()
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_prefilters_do_not_drop_candidates(spark, monkeypatch):
    def spelling_variants(word):
        tokens = (f"[{word}]", f"({word})")
        return [
            f" {word} ",
            *(s % token for token in tokens for s in ("%s", " %s", "%s ", " %s ")),
        ]

    texts = [
        f"jo{at}example{dot}org"
        for at in spelling_variants("at")
        for dot in (*spelling_variants("dot"), ".")
    ]
    texts += ["a@b.co", "ab:cd::ef", "415-555-0134"]
    prefiltered_spans = collect_candidate_spans(spark, texts)
    for prefilter_key in pii_candidates._PREFILTERS:
        monkeypatch.setitem(pii_candidates._PREFILTERS, prefilter_key, isnotnull)
    assert sum(map(bool, prefiltered_spans)) == len(texts)
    assert prefiltered_spans == collect_candidate_spans(spark, texts)


def test_distinguishes_obfuscated_emails_from_prose(spark, detector):
    cases = {
        "mail jo at example [dot] org": "mail [email]",
        "contact: jo at example(dot)org": "contact: [email]",
        "write to john.doe at gmail.com": "write to [email]",
        "The host at 10.0.0.1 is down": "The host at [ip] is down",
    }
    prose = [
        "The film is available at example.com",
        "call me at 10.30 today",
        "It sells at 4.99",
    ]
    assert redact_texts(spark, detector, [*cases, *prose]) == [*cases.values(), *prose]


def test_context_window_is_not_truncated_by_adjacent_matches(spark):
    rng = random.Random(3)
    fragments = ["4155550134", "a@b.co", ", ", " ", " ", "é😀", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=5 * n)) for n in range(60)] + [
        " " * 250 + "a@b.co"
    ]
    spans = [
        (text, span)
        for text, candidates in zip(texts, collect_candidate_spans(spark, texts))
        for span in candidates
    ]
    has_full_context = [
        (span.before, span.after) == (text[: span.start][-32:], text[span.end :][:32])
        for text, span in spans
    ]
    assert sum(has_full_context) == len(spans) > 1000


def test_context_keyword_applies_to_subsequent_numbers_in_list(spark, detector):
    cases = {
        "phone: 4155550134, 4155550135": "phone: [phone], [phone]",
        "phone: 4155550134,4155550135": "phone: [phone],[phone]",
        "call 415-555-0134 415-555-0135": "call [phone] [phone]",
        "SSN 219099999, 219099998": "SSN [ssn], [ssn]",
        "order 415-555-0134, 415-555-0135": "order 415-555-0134, 415-555-0135",
    }
    assert redact_texts(spark, detector, cases) == list(cases.values())


def test_long_character_runs_take_linear_time(spark, detector):
    texts = ["a" * 400_000 + " @ dot ", "1" * 400_000, "+1" + " " * 400_000]
    assert redact_texts(spark, detector, texts) == texts


def test_untrained_detector_selects_only_base_spans(spark):
    untrained = fit_detector(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained, ["a@b.co, 415-555-0134"]) == [
        "[email], 415-555-0134"
    ]
    assert redact_texts(spark, untrained, []) == []


def test_compiled_tree_matches_mllib_predictions(spark):
    points = spark.range(300).select(array(randn(1) / 1e6, randn(2)).alias("x"))
    points = points.withColumns(
        {"features": array_to_vector("x"), "label": expr("x[0] * x[1]")}
    )
    model = DecisionTreeRegressor(maxDepth=4).fit(
        points.withColumn("label", points.label * 1e6)
    )
    compiled = expr(tree_to_sql(read_tree(model), "x"))
    assert model.numNodes > 15
    assert model.transform(points).filter(compiled != col("prediction")).isEmpty()


def reference_redact(text, spans):
    segments, cursor = [], 0
    for kind, start, end in spans:
        segments += [f"{text[cursor:start]}[{kind}]"] * (start >= cursor)
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def test_redaction_matches_reference_for_nested_and_adjacent_spans(spark):
    rng, cases = random.Random(2), []
    for case_id in range(200):
        text = "".join(
            rng.choices("ab é😀\r\n\x00%", k=rng.choice([1, 9, 255, 256, 512, 1500]))
        )
        starts = sorted(rng.choices(range(len(text)), k=case_id % 12))
        ends = (min(start + rng.choice([1, 2, 30, 300]), len(text)) for start in starts)
        cases.append(
            (
                case_id,
                text,
                [(f"k{n}", *bounds) for n, bounds in enumerate(zip(starts, ends))],
            )
        )
    schema = (
        "id int, text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    pii_df = spark.createDataFrame(cases, schema)
    expected = [
        (case_id, reference_redact(text, spans)) for case_id, text, spans in cases
    ]
    assert rows(pii_df, "id", redact_spans(pii_df.text, pii_df.spans)) == expected


def test_redacts_all_spans_in_long_text(spark):
    span_sql = "named_struct('kind', 'email', 'start', 9 * n + 2, 'end', 9 * n + 8)"
    pii_df = spark.range(200_000, 200_001).selectExpr(
        "repeat('é a@b.co ', int(id)) AS text",
        f"transform(sequence(0, int(id) - 1), n -> {span_sql}) AS spans",
    )
    assert rows(pii_df, redact_spans(pii_df.text, pii_df.spans)) == [
        ("é [email] " * 200_000,)
    ]
