"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are hashed to 64-bit fingerprints, and identical fingerprints are combined before the shuffle,
so any number of exact duplicates costs a single trie leaf. Groups are the connected components of
the graph that links similar fingerprints.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnull

from playtrail.llm.corpus import read_table
from playtrail.llm.hamming_trie import find_spanning_edges
from playtrail.llm.rows import join_distinct_rows, record, row_hash, unpack_rows
from playtrail.llm.text import map_texts
from playtrail.operators.graph import connected_components
from playtrail.operators.joins import lookup
from playtrail.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Duplicate shingles count each time.
    Text with fewer than `shingle_words` words forms one shingle, and text with no words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _fingerprint(shingle_words: int) -> Column:
    hashed = map_texts(
        lambda texts: (simhash(text, shingle_words) for text in texts), "bigint"
    )
    return hashed.alias("fingerprint")


def _fingerprint_components(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint as `node`, with its `component` and minimum `order_col`."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(order_col).alias(order_col)
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance)
    return connected_components(
        distinct.withColumnRenamed("fingerprint", "node"), edges
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum id).

    All fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    Texts without words have fingerprint 0 and are linked as usual. So are rows with a null id; a
    group with only null ids gets a null `component_id`. Sharing an id does not itself link rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint(shingle_words)), "fingerprints"
    )
    nodes = materialize(
        _fingerprint_components(fingerprints, "doc_id", max_distance), "components"
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = lookup(nodes, component_ids, ["component"])
    assignments = assignments.select(col("node").alias("fingerprint"), "component_id")
    return lookup(fingerprints, assignments, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Null ids sort last. Ties are broken by row hash, and identical rows are kept only once.
    """
    rank = record(unnamed=isnull("doc_id"), doc_id=col("doc_id"), key=row_hash(docs))
    fingerprints = docs.select(rank.alias("rank"), _fingerprint(shingle_words))
    nodes = _fingerprint_components(fingerprints, "rank", max_distance)
    canonical_keys = nodes.groupBy("component").agg(F.min("rank")["key"].alias("key"))
    return unpack_rows(join_distinct_rows(docs, materialize(canonical_keys, "staying")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
