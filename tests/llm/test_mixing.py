import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from playtrail.llm.mixing import mix, named_weights, plan_mix, run_mix_sources
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    split_on_whitespace,
    with_conflicting_columns,
    write_documents,
)
from tests.support import physical_plan, rows


def make_skewed_rows():
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["a", "B", "é", "\uffff", "z", None]
    sizes = (int(rng.lognormvariate(3.5, 1)) for _ in range(800))
    return [(n, "w " * size, None, rng.choice(sources)) for n, size in enumerate(sizes)]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def max_size_gap(sizes):
    """Return the most by which a size exceeds the sum of those before it in ascending order."""
    ordered = sorted(sizes)
    return max(
        size - prefix_sum
        for size, prefix_sum in zip(ordered, accumulate(ordered, initial=0))
    )


@pytest.fixture(scope="module")
def planned(spark, tmp_path_factory):
    corpus = make_skewed_rows() + make_edge_case_rows()
    corpus_dir = write_documents(tmp_path_factory.mktemp("mix"), corpus)
    by_source = defaultdict(list)
    for row in run_mix_sources(spark, corpus_dir).collect():
        by_source[row.source].append(row)
    return corpus, by_source


def test_each_source_meets_target_within_half_max_document_size(planned):
    corpus, by_source = planned
    sizes = Counter()
    for _, text, _, source in corpus:
        sizes[source] += len(split_on_whitespace(text))
    assert sum(map(len, by_source.values())) == len(corpus)
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in group)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


def test_sampling_rates_are_exponential_in_size_and_meet_target(planned):
    for group in planned[1].values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, abs=0.5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in group
            if row.size and 0 < row.rate < 1.999
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_matches_plan_in_any_row_order_without_shuffling_text(spark, planned):
    corpus, by_source = planned
    docs = with_conflicting_columns(documents(spark, corpus[::-1]))
    mixed_df = mix(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert "Exchange hashpartitioning" not in physical_plan(mixed_df)
    expected = (
        row for group in by_source.values() for row in group for _ in range(row.copies)
    )
    assert Counter(rows(mixed_df, "doc_id", "copies")) == Counter(
        (r.doc_id, "mine") for r in expected
    )


def test_small_documents_offset_rounding_error_of_large_documents(spark):
    rng = random.Random(2)
    doc_sizes = {
        f"few {n}": [900, 700, *rng.choices(range(1, 120), k=40), 2, 1]
        for n in range(6)
    }
    doc_sizes |= {
        f"many {n}": [3000, 2500, 2000, *rng.choices([3, 4], k=900)] for n in range(3)
    }
    doc_specs = [
        (source, size) for source, sizes in doc_sizes.items() for size in sizes
    ]
    docs = documents(
        spark,
        [(n, "w " * size, None, source) for n, (source, size) in enumerate(doc_specs)],
    )
    weights = named_weights({source: sum(sizes) for source, sizes in doc_sizes.items()})
    error_expr = F.sum(col("size") * col("copies")) - first("target")
    for volume in (0.6, 1.2):
        errors = dict(
            rows(plan_mix(docs, weights, volume).groupBy("source").agg(error_expr))
        )
        for source, sizes in doc_sizes.items():
            assert abs(errors[source]) <= max(
                max_size_gap(sizes) / 2, sum(sizes) / 1000
            )


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    docs = documents(
        spark, [(1, "w " * 100, None, "down"), (2, "w " * 100, None, "up")]
    )
    plan = plan_mix(docs, named_weights({"down": 14, "up": 16}))
    assert rows(plan, "source", "copies") == [("down", 1), ("up", 2)]


def test_copy_counts_of_duplicate_rows_are_rounded_separately(spark):
    plan = plan_mix(
        with_conflicting_columns(documents(spark, [(1, "a b c", None, "web")] * 40))
    )
    assert Counter(rows(plan, "size", "copies")) == {(3, 1): 20, (3, 2): 20}


def test_named_weights_resample_listed_sources_and_exclude_others(spark):
    corpus = [(n, None, None, ("web", "books", "spam")[n % 3]) for n in range(300)]
    weights = named_weights({"web": 1, "books": 9})
    plan = plan_mix(
        documents(spark, corpus), weights, volume=1, max_copies=3, size=lit(10)
    )
    assert rows(plan.groupBy("source").sum("copies")) == [
        ("books", 270),
        ("spam", 0),
        ("web", 30),
    ]


def test_empty_input_returns_empty_plan(spark, tmp_path):
    assert rows(run_mix_sources(spark, write_documents(tmp_path, []))) == []
