"""Detect benchmark contamination in a training corpus using suffix arrays over the corpus.

Each task splits its documents into size-bounded shards and builds a word-level suffix array per
shard. Every suffix of every benchmark item is then binary-searched in each shard, which gives its
longest exact match and all positions of sufficiently long matches. Words are compared exactly,
and the search does not shuffle any text.

A benchmark has the columns `item_id` and `text`. It is sent to tasks in blocks of at most
`block_bytes` (a larger item gets its own block), and each block costs one pass over the corpus.
Blocks after the first materialize only their hits, which are joined back to the documents once.
Text is normalized with `WORD_NORMALIZATION_TABLE`, so ASCII case and punctuation are ignored.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    sha2,
    sort_array,
)

from playtrail.llm.corpus import read_table
from playtrail.llm.rows import once, pack_rows, record, unpack_rows
from playtrail.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from playtrail.llm.text import WORD_NORMALIZATION_TABLE, map_texts, text_or_empty
from playtrail.operators.grouping import first_per_key, union_by_name
from playtrail.operators.joins import lookup
from playtrail.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_COLUMNS = ("hit_words", "item_ids")
_MATCH_SCHEMA = (
    "item_id string, item_word bigint, length bigint, doc_id bigint, doc_word bigint"
)
# Per-text memory overhead, so that empty texts also count towards the batch size limit.
_BYTES_PER_TEXT = 64

Element = TypeVar("Element")


def _batch_by_size(
    elements: Iterable[Element], max_bytes: int, size: Callable[[Element], int] = len
) -> Iterator[list[Element]]:
    """Yield batches of at most `max_bytes`.

    An oversized element gets its own batch. Empty input yields one empty batch.
    """
    batch, batch_bytes = [], 0
    for element in elements:
        element_bytes = size(element) + _BYTES_PER_TEXT
        if batch and batch_bytes + element_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(element)
        batch_bytes += element_bytes
    yield batch


def _tokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the word count of each text."""
    normalized = b" ".join([b"", *texts, b""]).translate(WORD_NORMALIZATION_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = np.append(0, np.cumsum(ends - starts)), normalized.translate(None, b" ")
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return words, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(length)` for each length in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class _BenchmarkBlock:
    """A tokenized block of benchmark items. The NumPy arrays have one entry per word (suffix)."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]]):
        words, word_counts = _tokenize([text for _, text in items])
        encoded = words.dictionary_encode()
        self.ids = [item_id for item_id, _ in items]
        self.vocabulary = encoded.dictionary
        self.tokens = encoded.indices.to_numpy() + 1
        self.item = np.repeat(np.arange(len(items)), word_counts)
        self.word = _concat_ranges(word_counts)
        self.item_length = word_counts[self.item]


class _ShardIndex:
    """A shard's suffix array, with the `longest` match length for every benchmark suffix."""

    def __init__(self, texts: Sequence[bytes], items: _BenchmarkBlock):
        words, self.word_counts = _tokenize(texts)
        vocab_ids = pc.index_in(words, value_set=items.vocabulary)
        ends = np.cumsum(self.word_counts)
        tokens = np.insert(
            vocab_ids.fill_null(SEPARATOR_TOKEN - 1).to_numpy() + 1,
            ends,
            SEPARATOR_TOKEN,
        )
        self._first_places = ends - self.word_counts + np.arange(len(texts))
        self.suffixes = SuffixArray(tokens, items.tokens)
        starts = np.arange(len(items.tokens))
        self.longest = self.suffixes.longest_matches(
            starts, items.item_length - items.word
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document indices and word offsets within those documents."""
        doc_indices = np.searchsorted(self._first_places, positions, side="right") - 1
        return doc_indices, positions - self._first_places[doc_indices]


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    return map(
        _BenchmarkBlock,
        _batch_by_size(
            items_df.toLocalIterator(), block_bytes, lambda item: len(item[1])
        ),
    )


def _find_shard_overlaps(
    texts: Sequence[bytes], items: _BenchmarkBlock, window: int
) -> Iterator[tuple]:
    shard = _ShardIndex(texts, items)
    widths = np.minimum(items.item_length, window)
    matched = np.flatnonzero(shard.longest >= widths)
    # Deduplicate windows repeated within or across items so that each is processed only once.
    bounds = np.stack(
        [*shard.suffixes.ranges(matched, widths[matched]), widths[matched]]
    )
    (low, high, width), inverse_indices = np.unique(bounds, axis=1, return_inverse=True)
    item_ids_by_window = [set() for _ in low]
    for window_idx, item_idx in zip(inverse_indices.ravel(), items.item[matched]):
        item_ids_by_window[window_idx].add(items.ids[item_idx])
    item_ids_by_window = [frozenset(ids - {None}) for ids in item_ids_by_window]

    window_indices = np.repeat(np.arange(len(low)), high - low)
    positions = shard.suffixes.order[low[window_indices] + _concat_ranges(high - low)]
    item_id_sets_by_doc = defaultdict(set)
    for doc_idx, window_idx in np.unique(
        [shard.locate(positions)[0], window_indices], axis=1
    ).T:
        item_id_sets_by_doc[doc_idx].add(item_ids_by_window[window_idx])

    end_counts = np.bincount(positions + width[window_indices])
    doc_indices, offsets = shard.locate(
        np.flatnonzero(
            np.cumsum(np.bincount(positions, minlength=len(end_counts)) - end_counts)
        )
    )
    hit_words = np.split(
        offsets.astype(np.int32), np.searchsorted(doc_indices, np.arange(1, len(texts)))
    )
    for doc_idx, word_count in enumerate(shard.word_counts.tolist()):
        yield word_count, hit_words[doc_idx], sorted(
            frozenset().union(*item_id_sets_by_doc[doc_idx])
        )


def _iter_overlaps(
    items: _BenchmarkBlock, window: int, shard_bytes: int, texts: Iterable[bytes]
) -> Iterator[tuple]:
    for shard in _batch_by_size(texts, shard_bytes):
        yield from _find_shard_overlaps(shard, items, window)


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256)


def _find_hits_by_digest(docs_df: DataFrame, search_expr: Column) -> DataFrame:
    """Return the `digest` and hits of each distinct text in which `search_expr` finds a match."""
    hits_df = docs_df.select("text", search_expr.alias("found")).filter(
        F.size("found.hit_words") > 0
    )
    return hits_df.select(_text_digest().alias("digest"), "found.*").dropDuplicates(
        ["digest"]
    )


def _search_benchmark_blocks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each packed `row` with its overlaps across all benchmark blocks in `found`."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    search_exprs = (
        once(
            map_texts(
                partial(_iter_overlaps, items, window, shard_bytes), _OVERLAP_SCHEMA
            )
        )
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    first_expr = next(search_exprs)
    extra_hit_dfs = [
        materialize(_find_hits_by_digest(docs_df, expr), "hits")
        for expr in search_exprs
    ]
    if not extra_hit_dfs:
        return pack_rows(docs_df, found=first_expr)
    # Each distinct text has at most one row per block.
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    hits_df = union_by_name(extra_hit_dfs).groupBy("digest").agg(*agg_exprs)
    merged_hits = {
        name: sort_array(array_union(f"found.{name}", coalesce(name, array())))
        for name in _HIT_COLUMNS
    }
    packed_df = pack_rows(docs_df, digest=_text_digest(), found=first_expr)
    packed_df = lookup(packed_df, materialize(hits_df, "all-hits"), ["digest"])
    return packed_df.select(
        "row", record(n_words=col("found.n_words"), **merged_hits).alias("found")
    )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `hit_words` and `item_ids` to the documents.

    A window is any `window` consecutive words of a benchmark item. A shorter item forms a single
    window, and an item without words has none. `hit_words` lists the zero-based positions of the
    document words covered by a matching window. `item_ids` lists the matching items' ids as
    sorted, distinct strings; an item with a null id still produces hits. Documents are never
    split across shards, and neither `shard_bytes` nor `block_bytes` affects the result.
    """
    packed_df = _search_benchmark_blocks(
        docs_df, benchmark_df, window, shard_bytes, block_bytes
    )
    return unpack_rows(
        packed_df, **{name: col("found")[name] for name in ("n_words", *_HIT_COLUMNS)}
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no `find_overlaps` hits, unchanged. Empty and null texts are kept."""
    packed_df = _search_benchmark_blocks(
        docs_df, benchmark_df, window, shard_bytes, block_bytes
    )
    return unpack_rows(packed_df.filter(F.size("found.hit_words") == 0))


def _find_shard_matches(
    docs: Sequence[tuple[int | None, bytes]], items: _BenchmarkBlock, min_words: int
) -> pa.RecordBatch:
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    shard = _ShardIndex([text for _, text in docs], items)
    matched = np.flatnonzero(shard.longest >= max(min_words, 1))
    bounds = np.stack(shard.suffixes.ranges(matched, shard.longest[matched]))
    unique_bounds, inverse_indices = np.unique(bounds, axis=1, return_inverse=True)
    first_positions = np.array(
        [shard.suffixes.order[low:high].min() for low, high in unique_bounds.T],
        np.int64,
    )
    doc_indices, offsets = shard.locate(first_positions[inverse_indices.ravel()])
    columns = {
        "item_id": pa.array(
            [items.ids[item_idx] for item_idx in items.item[matched]], pa.string()
        ),
        "item_word": items.word[matched],
        "length": shard.longest[matched],
        "doc_id": pa.array([docs[doc_idx][0] for doc_idx in doc_indices], pa.int64()),
        "doc_word": offsets,
    }
    return pa.record_batch(columns)


def longest_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest corpus match for each suffix of each benchmark item.

    Returns one row per `item_id` and `item_word` offset that starts an exact match of at least
    `min_words` words, with the `length` and position (`doc_id`, `doc_word`) of the longest match.
    Ties are broken by the lowest document id, then by the earliest position.
    """

    def search_partition(
        items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard in _batch_by_size(rows, shard_bytes, lambda row: len(row[1])):
            yield _find_shard_matches(shard, items, min_words)

    def select_longest(matches_df: DataFrame) -> DataFrame:
        sort_columns = {"shortness": -col("length"), "unnamed": isnull("doc_id")}
        keys = ["item_id", "item_word"]
        order_by = [*sort_columns, "doc_id", "doc_word"]
        return first_per_key(matches_df.withColumns(sort_columns), keys, order_by).drop(
            *sort_columns
        )

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    block_match_dfs = (
        materialize(
            select_longest(
                texts_df.mapInArrow(partial(search_partition, items), _MATCH_SCHEMA)
            ),
            "matches",
        )
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    return select_longest(union_by_name(block_match_dfs))


def run_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and with which items."""
    overlaps_df = find_overlaps(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
