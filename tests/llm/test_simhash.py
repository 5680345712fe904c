import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm.hamming_trie import (
    TrieForest,
    build_blocking_masks,
    find_spanning_edges,
)
from playtrail.llm.simhash import drop_near_duplicates, run_near_duplicates, simhash
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_rows,
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
    write_documents,
)
from tests.support import make_df, sort_nulls_last, rows


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(fingerprints, edges):
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(seed):
    """Return unsigned fingerprints: a dense cluster, small clusters, a long chain and outliers."""
    rng = random.Random(seed)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(100)]
    fingerprints = [flip_bits(centres[0], rng.randrange(7)) for _ in range(500)]
    fingerprints += [flip_bits(centre, rng.randrange(6)) for centre in centres * 4]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], 4))
    return sorted({0, 1, 2**63, 2**64 - 1, *fingerprints})


def make_corpus_with_duplicates():
    originals = [generate_text(seed, 900) for seed in range(6)]
    edited = [f"{text} edit {n}" for text in originals[:4] for n in range(5)]
    texts = [
        *originals,
        *edited,
        *[originals[5].replace("la", "LA")] * 30,
        "a b",
        "A\tb\n",
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None)
@given(st.text("aB É\t\n\x1c\x85😀", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash(b"word " * 200_000) == simhash(b"word word word word")


@pytest.mark.parametrize("budget", [0, 4, 9])
def test_trie_walk_finds_each_pair_within_distance_once(budget):
    fingerprints = generate_clustered_fingerprints(1)
    root = np.array([0])
    leaves = np.array(fingerprints, np.uint64)
    forest = TrieForest(leaves, ~leaves, root)
    actual = np.sort(
        leaves[np.hstack(list(forest.walk(forest.siblings(root), budget)))], axis=0
    )
    assert sorted(map(tuple, actual.T.tolist())) == find_pairs_within_distance(
        fingerprints, budget
    )


@given(
    st.sampled_from([0, 10**4, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=4)
)
def test_any_four_bits_are_excluded_by_some_blocking_mask(count, bits):
    assert any(
        all(not mask >> bit & 1 for bit in bits)
        for mask in build_blocking_masks(count, 4)
    )


@pytest.mark.parametrize("cell_size", [8, 4096])
def test_spanning_edges_preserve_components_with_fewer_pairs(spark, cell_size):
    fingerprints = (
        np.array(generate_clustered_fingerprints(2), np.uint64).view(np.int64).tolist()
    )
    df = make_df(spark, {"fingerprint": "bigint"}, zip(fingerprints))
    edges = set(rows(find_spanning_edges(df, 4, cell_size)))
    pairs = find_pairs_within_distance(fingerprints, 4)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs)


def test_components_and_deduplication_match_brute_force(spark, tmp_path):
    corpus = make_corpus_with_duplicates()
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in corpus
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 1
    min_doc_ids = {
        component: min(
            (
                n
                for n, value in doc_fingerprints
                if value in component and n is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in doc_fingerprints
    ]
    assert rows(
        run_near_duplicates(spark, write_documents(tmp_path, corpus))
    ) == sort_nulls_last(expected)

    docs = with_conflicting_columns(documents(spark, corpus))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated, "doc_id", "key") == sort_nulls_last(
        (n, "mine") for n in min_doc_ids.values()
    )


def test_empty_table_has_no_duplicate_groups(spark, tmp_path):
    assert rows(run_near_duplicates(spark, write_documents(tmp_path, []))) == []
