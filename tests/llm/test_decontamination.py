import hashlib
import random
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm import decontamination
from playtrail.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    longest_matches,
    run_benchmark_overlaps,
)
from playtrail.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    BENCHMARK_COLUMNS,
    make_edge_case_rows,
    documents,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
    write_documents,
    write_table,
)
from tests.support import make_df, sort_nulls_last, physical_plan, rows, values


def reference_overlaps(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        tokens = tokenize_words(item_text)
        width = min(ngram_size, len(tokens))
        ngrams = {
            tuple(tokens[i : i + width])
            for i in range(len(tokens) - width + 1)
            if tokens
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def generate_repetitive_texts(seed, count, word_limit):
    """Generate (id, text) rows from a tiny vocabulary so that overlaps occur by chance."""
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices("aabbc", k=rng.randrange(word_limit))))
        for n in range(count)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(1, 4), max_size=12)
)
def test_suffix_array_search_matches_brute_force(tokens, query):
    suffixes = SuffixArray(np.array(tokens, np.int32), np.array(query, np.int32))
    starts = np.arange(len(query))
    lengths = suffixes.longest_matches(starts, len(query) - starts)
    for start, length, low, high in zip(
        starts, lengths, *suffixes.ranges(starts, lengths)
    ):
        lcp_lengths = [
            len(commonprefix([query[start:], tokens[i:]])) for i in range(len(tokens))
        ]
        assert length == max(lcp_lengths, default=0)
        if length:
            positions = [i for i, lcp in enumerate(lcp_lengths) if lcp == length]
            assert sorted(suffixes.order[low:high]) == positions


def test_overlap_report_matches_reference(spark, tmp_path):
    question = generate_text("question", 30)
    long_text = make_edge_case_rows()[6][1]
    words = tokenize_words(question)
    items = [
        (10, question),
        (10, question),
        (9, " ".join(words[5:20])),
        (2, "Tiny, tiny ITEM!"),
        (3, long_text[-4000:]),
        (None, "an item without id"),
        (4, "?!"),
        (5, None),
    ]
    corpus = [
        (1, f"before {question.replace(' ', ' -- ').replace('la', 'LA')} after"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:18])),
        (4, " ".join(words[20:])),
        (5, "tiny tiny tiny item; tiny item; an item without id"),
        *make_edge_case_rows(),
    ]
    write_table(tmp_path, "benchmark", BENCHMARK_COLUMNS, items)
    report = run_benchmark_overlaps(spark, write_documents(tmp_path, corpus))
    expected = []
    for doc_id, text, *_ in corpus:
        word_count, hits, item_ids = reference_overlaps(text, items, 10)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, word_count, len(hits), len(item_ids), digest, bool(hits))
        )
    assert [row[0] for row in expected if row[-1]] == [1, 4, 5, 905]
    assert rows(report) == sort_nulls_last(expected)
    assert "Exchange" not in physical_plan(report)


def test_overlaps_match_reference_with_small_shards_and_blocks(spark):
    corpus = generate_repetitive_texts(1, 60, 30)
    items = generate_repetitive_texts(2, 8, 14)
    docs = documents(spark, corpus)
    benchmark = make_df(spark, BENCHMARK_COLUMNS, items)
    overlaps_df = find_overlaps(with_conflicting_columns(docs), benchmark, 6, 500, 250)
    expected = [
        (doc_id, *reference_overlaps(text, items, 6)) for doc_id, text in corpus
    ]
    assert rows(overlaps_df, "doc_id", "n_words", "hit_words", "item_ids") == expected


def test_additional_blocks_materialize_only_distinct_matched_texts(spark):
    items = [
        (1, "first answer"),
        (2, "second answer"),
        (None, "third answer"),
        (2, "answer third"),
    ]
    corpus = [(n, "first answer, second answer, third answer") for n in range(50)]
    corpus += [(50, "only the second answer"), *make_edge_case_rows()]
    docs = documents(spark, corpus)
    benchmark = make_df(spark, BENCHMARK_COLUMNS, items)
    with patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as spy:
        overlaps_df = find_overlaps(
            with_conflicting_columns(docs), benchmark, block_bytes=1
        )
    *block_counts, merged_count = (call.args[0].count() for call in spy.call_args_list)
    assert (block_counts, merged_count) == ([2, 1, 1], 2)
    expected = [
        (doc_id, *reference_overlaps(text, items, 10)) for doc_id, text, *_ in corpus
    ]
    assert rows(
        overlaps_df, "doc_id", "n_words", "hit_words", "item_ids"
    ) == sort_nulls_last(expected)
    clean_df = drop_contaminated(docs, benchmark, block_bytes=1)
    assert rows(clean_df) == rows(documents(spark, make_edge_case_rows()))


def test_longest_match_lengths_and_positions_are_correct_across_shards(spark):
    corpus = generate_repetitive_texts(3, 30, 30)
    items = generate_repetitive_texts(4, 6, 14)
    suffixes = [
        (n, i, text.split()[i:]) for n, text in corpus for i in range(len(text.split()))
    ]
    expected = []
    for item_id, text in items:
        for start in range(len(text.split())):
            query = text.split()[start:]
            neg_len, *location = min(
                (-len(commonprefix([query, s])), n, i) for n, i, s in suffixes
            )
            expected += [(str(item_id), start, -neg_len, *location)] * (neg_len <= -3)
    docs = documents(spark, corpus[::-1])
    benchmark = make_df(spark, BENCHMARK_COLUMNS, items)
    assert (
        rows(longest_matches(docs.repartition(3), benchmark, 3, 400, 250)) == expected
    )


def test_drops_only_contaminated_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a leaked answer."), *make_edge_case_rows()])
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, BENCHMARK_COLUMNS, [(1, "Leaked answer")])
    )
    assert rows(clean_df) == rows(docs.filter("doc_id IS DISTINCT FROM 1"))


def test_empty_inputs_produce_no_matches(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = make_df(spark, BENCHMARK_COLUMNS, [(1, "a b")])
    assert values(drop_contaminated(docs, benchmark.limit(0)), "doc_id") == [1]
    assert rows(drop_contaminated(docs.limit(0), benchmark)) == []
    assert rows(longest_matches(docs.limit(0), benchmark)) == []
    assert rows(longest_matches(docs.repartition(2), benchmark.limit(0))) == []
