"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

The join traverses pairs of trie nodes. The bits on which two nodes are known to differ accumulate
with depth, and a pair is pruned as soon as their count exceeds the maximum distance.

Two techniques distribute the traversal across a cluster without missing any match:

- The bits are split into more blocks than the maximum distance, so matching fingerprints agree
  on some blocks. Each combination of blocks is the prefix of one trie, and only nodes that share
  that prefix (the same `root`) need to be compared.
- A skewed root is partitioned into cells, which are subtries of bounded size. The traversal first
  descends to the cells, and separate tasks then process the remaining candidate cell pairs.

Each task emits a spanning forest of its matches instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from playtrail.operators.joins import lookup
from playtrail.session import get_shuffle_partitions
from playtrail.sources.scratch import materialize

# Join roles: a trie is self-joined (_ALONE), or is the left (_HOST) or right (_GUEST) side.
_ALONE, _HOST, _GUEST = 0, 1, 2

_TARGET_ROOT_SIZE = 256
_WANTED_CELLS = 128
_SMALLEST_CELL = 1 << 12
_LARGEST_CELL = 1 << 16
_CELL_STRIDE_BITS = 2
_ROWS_PER_CALL = 1 << 15
_PAIR_BATCH_SIZE = 1 << 15


class TrieForest:
    """Path-compressed binary tries, stored in arrays indexed by node.

    A leaf represents one fingerprint or a whole cell. `ones` and `zeros` are masks of the bits
    that are 1 or 0 throughout a node's subtree. Node t is the root of trie t.
    """

    def __init__(self, ones: np.ndarray, zeros: np.ndarray, starts: np.ndarray):
        """Build one trie per leaf range in `starts`. Each range must be ascending by `ones`."""
        # A node splits between the adjacent leaves that differ in the most significant bit.
        split_order = np.argsort(np.append(ones[:-1] ^ ones[1:], np.uint64(0)))
        split_rank = np.argsort(split_order)
        padded_ones = np.pad(ones, (0, 1))
        padded_zeros = np.pad(zeros, (0, 1))
        first = starts
        end = np.append(starts[1:], len(ones))
        trie = np.arange(len(starts))
        levels, num_nodes = [], 0
        while first.size:
            num_nodes += first.size
            is_internal = end - first > 1
            spans = _interleave(first, end)
            all_ones = np.bitwise_and.reduceat(padded_ones, spans)[::2]
            all_zeros = np.bitwise_and.reduceat(padded_zeros, spans)[::2]
            left_child = num_nodes + 2 * (np.cumsum(is_internal) - 1)
            levels.append((all_ones, all_zeros, first, end - first, left_child, trie))
            first = first[is_internal]
            end = end[is_internal]
            trie = np.repeat(trie[is_internal], 2)
            split = (
                split_order[
                    np.maximum.reduceat(split_rank, _interleave(first, end - 1))[::2]
                ]
                + 1
            )
            first = _interleave(first, split)
            end = _interleave(split, end)
        columns = map(np.concatenate, zip(*levels))
        (
            self.ones,
            self.zeros,
            self.first_leaf,
            self.leaves,
            self.left_child,
            self.trie,
        ) = columns

    def siblings(self, trie_ids: np.ndarray) -> np.ndarray:
        """Return the sibling node pairs needed to self-join each given trie, as a (2, n) array."""
        left = self.left_child[(self.leaves > 1) & np.isin(self.trie, trie_ids)]
        return np.stack([left, left + 1])

    def walk(self, pairs: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of all leaf pairs under the node `pairs` that are within `max_distance`."""
        pending = [pairs]
        while pending:
            pairs = pending.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                pending += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            differing_bits = (self.ones[a] & self.zeros[b]) | (
                self.zeros[a] & self.ones[b]
            )
            a, b = pairs.compress(
                np.bitwise_count(differing_bits) <= max_distance, axis=1
            )
            larger = np.where(self.leaves[a] >= self.leaves[b], a, b)
            pairs = np.stack([larger, a + b - larger])
            is_leaf_pair = self.leaves[larger] == 1
            yield self.first_leaf[pairs.compress(is_leaf_pair, axis=1)]
            if not is_leaf_pair.all():
                larger, smaller = pairs.compress(~is_leaf_pair, axis=1)
                child = self.left_child[larger]
                pending.append(np.hstack([[child, smaller], [child + 1, smaller]]))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int | None = None
) -> DataFrame:
    """Return (`source`, `target`) edges that span the connected components of the match graph.

    Two fingerprints match if they differ in at most `max_distance` bits. `fingerprints_df` is a
    materialized table of distinct `fingerprint` values. No trie in a task has more than twice
    `cell_size` leaves; this setting does not affect the components. By default it grows with the
    row count up to a fixed limit, because larger cells are replicated to fewer joins.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be 0 to 63 bits")
    num_fingerprints = fingerprints_df.count()
    cell_size = cell_size or min(
        max(num_fingerprints // _WANTED_CELLS, _SMALLEST_CELL), _LARGEST_CELL
    )
    masks = build_blocking_masks(num_fingerprints, max_distance)
    fingerprint = col("fingerprint")
    mask = col("mask")
    members_df = fingerprints_df.withColumn("mask", explode(lit(masks))).select(
        fingerprint, xxhash64(mask, fingerprint.bitwiseAND(mask)).alias("root")
    )
    skewed_roots_df = materialize(
        _find_oversized_nodes(members_df, ["root"], cell_size), "crowded-roots"
    )
    tries_df = lookup(members_df, skewed_roots_df, ["root"], "left_anti").select(
        fingerprint, col("root").alias("join"), lit(_ALONE).alias("role")
    )
    if not skewed_roots_df.isEmpty():
        cell_members_df = _partition_into_cells(
            lookup(members_df, skewed_roots_df, ["root"], "left_semi"), cell_size
        )
        tries_df = tries_df.unionByName(
            _plan_cell_joins(cell_members_df, max_distance, cell_size)
        )

    # Batch many small tries into each UDF call.
    num_partitions = get_shuffle_partitions(fingerprints_df.sparkSession)
    num_calls = max(math.ceil(tries_df.count() / _ROWS_PER_CALL), 4 * num_partitions)
    return (
        tries_df.withColumn("call", pmod("join", lit(num_calls)))
        .repartition(num_partitions, "call")
        .groupBy("call")
        .applyInArrow(
            lambda rows: _execute_cell_joins(rows, max_distance),
            "source bigint, target bigint",
        )
    )


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` agree under at least one.

    Larger inputs get more and wider masks, which keeps the typical root small.
    """
    prefix_bits = math.log2(max(num_fingerprints / _TARGET_ROOT_SIZE, 1))
    blocks_per_mask = max(math.ceil(max_distance * prefix_bits / (64 - prefix_bits)), 1)
    blocks = np.array_split(
        np.int64(1) << np.arange(64), max_distance + blocks_per_mask
    )
    return [
        sum(subset)
        for subset in combinations(
            (int(bits.sum()) for bits in blocks), blocks_per_mask
        )
    ]


def _find_oversized_nodes(
    members_df: DataFrame, node_keys: list[str], max_size: int
) -> DataFrame:
    return (
        members_df.groupBy(*node_keys)
        .count()
        .filter(col("count") > max_size)
        .select(*node_keys)
    )


def _partition_into_cells(members_df: DataFrame, cell_size: int) -> DataFrame:
    """Add `cell`, the path to each fingerprint's highest ancestor that fits within `cell_size`."""
    levels = explode(lit(list(range(0, 64, _CELL_STRIDE_BITS))))
    path = expr("shiftleft(shiftrightunsigned(fingerprint, bits_below), bits_below)")
    ancestors_df = members_df.withColumn("bits_below", levels).withColumn("path", path)
    node_keys = ["root", "bits_below", "path"]
    oversized_df = materialize(
        _find_oversized_nodes(ancestors_df, node_keys, cell_size), "crowded-nodes"
    )
    eligible_df = lookup(ancestors_df, oversized_df, node_keys, "left_anti")
    cell = max_by("path", "bits_below").alias("cell")
    return materialize(eligible_df.groupBy("root", "fingerprint").agg(cell), "cells")


def _plan_cell_joins(
    cell_members_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Replicate each cell's fingerprints for every `join` in which the cell has a `role`."""
    cells_df = cell_members_df.groupBy("root", "cell").agg(
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
        count("*").alias("size"),
    )
    roles_df = cells_df.groupBy("root").applyInArrow(
        lambda rows: _pair_cells(rows, max_distance, cell_size),
        "root bigint, cell bigint, number bigint, role bigint",
    )
    return cell_members_df.join(
        materialize(roles_df, "cell-joins"), ["root", "cell"]
    ).select(
        "fingerprint", xxhash64("root", "number").alias("join"), col("role").cast("int")
    )


def _column_as_uint64(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].to_numpy().view(np.uint64)


def _pair_cells(cells: pa.Table, max_distance: int, cell_size: int) -> pa.Table:
    """Find the candidate cell pairs in one root's trie and batch them into numbered joins.

    The larger cell of a pair is the left side. It is joined to its right-side cells in batches
    of about `cell_size` fingerprints.
    """
    cells = cells.take(np.argsort(_column_as_uint64(cells, "ones")))
    sizes = cells["size"].to_numpy()
    root = np.array([0])
    cell_trie = TrieForest(
        _column_as_uint64(cells, "ones"), _column_as_uint64(cells, "zeros"), root
    )
    a, b = np.hstack(list(cell_trie.walk(cell_trie.siblings(root), max_distance)))
    left_cells = np.where(sizes[a] >= sizes[b], a, b)
    sort_order = np.argsort(left_cells, kind="stable")
    left_cells, right_cells = left_cells[sort_order], (a + b - left_cells)[sort_order]
    # Both terms are non-decreasing, so the id changes with each left cell and each full batch.
    join_ids = len(cells) + left_cells + np.cumsum(sizes[right_cells]) // cell_size
    unique_join_ids, first_pair = np.unique(join_ids, return_index=True)
    self_joins = np.arange(len(cells))
    roles = np.repeat(
        [_ALONE, _HOST, _GUEST],
        [len(self_joins), len(unique_join_ids), len(right_cells)],
    )
    join_cells = cells.select(["root", "cell"]).take(
        np.hstack([self_joins, left_cells[first_pair], right_cells])
    )
    assignments = join_cells.append_column(
        "number", [np.hstack([self_joins, unique_join_ids, join_ids])]
    )
    return assignments.append_column("role", [roles])


def _execute_cell_joins(rows: pa.Table, max_distance: int) -> pa.Table:
    """Run a batch of joins and link each fingerprint to the minimum of its connected component."""
    rows = rows.group_by(["join", "role", "fingerprint"], use_threads=False).aggregate(
        []
    )
    rows = rows.take(
        np.lexsort((_column_as_uint64(rows, "fingerprint"), rows["role"], rows["join"]))
    )
    fingerprints = _column_as_uint64(rows, "fingerprint")
    join = _column_as_uint64(rows, "join")
    role = rows["role"].to_numpy()
    starts = np.flatnonzero(
        np.append(True, (join[1:] != join[:-1]) | (role[1:] != role[:-1]))
    )
    forest = TrieForest(fingerprints, ~fingerprints, starts)
    self_joins, left_tries = (
        np.flatnonzero(role[starts] == role_id) for role_id in (_ALONE, _HOST)
    )

    vertices, vertex_indices = np.unique(
        fingerprints.view(np.int64), return_inverse=True
    )
    parents = np.arange(len(vertices))
    for leaf_pairs in forest.walk(
        np.hstack([forest.siblings(self_joins), [left_tries, left_tries + 1]]),
        max_distance,
    ):
        parents = _union_sets(parents, vertex_indices[leaf_pairs])
    has_parent = vertices != vertices[parents]
    return pa.table(
        {"source": vertices[has_parent], "target": vertices[parents][has_parent]}
    )


def _union_sets(parents: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). `parents` maps each element to its set's minimum."""
    while True:
        pairs = parents[pairs]
        pairs = pairs.compress(pairs[0] != pairs[1], axis=1)
        if not pairs.size:
            return parents
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
