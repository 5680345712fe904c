"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing.

Groups are hashed into blocks of bounded size, and differencing splits each block into one bundle
per shard. The bundles become the items of the next level, until they all fit in one block. They
are passed on individually rather than as a finished partition, so that bundles from many blocks
can offset one very large group. Each level shrinks the problem by a factor of about 1,000.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from playtrail.llm.corpus import read_table
from playtrail.llm.rows import join_distinct_rows, row_hash, unpack_rows
from playtrail.llm.text import text_or_empty
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import RunningSum, scan_blocks
from playtrail.session import get_shuffle_partitions
from playtrail.sources.scratch import materialize

_SLOT_BLOCK_BITS = 12
_DUPLICATE_BATCH_SIZE = 4096


def stored_size() -> Column:
    """Return the size of a document's text in UTF-8 bytes, plus one for its separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    shards: int = 8,
    group: Column | None = None,
    size: Column | None = None,
    block_items_per_shard: int = 1024,
) -> DataFrame:
    """Add `shard` and `slot`, the row's pseudo-random position in its shard, contiguous from 0.

    Rows with the same `group` (default: the text) share a shard. Total `size` (default:
    `stored_size`) is nearly equal across shards unless one group exceeds a shard's share. Each task
    balances about `block_items_per_shard * shards` items. The result depends only on the rows.

    Null and empty texts form one group, and a null size counts as 0. Duplicate rows get adjacent
    slots. With fewer groups than shards, some shards stay empty. Full rows are shuffled once, and
    again if any row has thousands of duplicates, to spread writing them across many tasks.
    """
    if shards < 1 or block_items_per_shard < 2:
        raise ValueError(
            "sharding needs at least one shard and two block items per shard"
        )
    row_sizes = df.select(
        row_hash(df).alias("key"),
        # Hash collisions are harmless: the groups just share a shard.
        xxhash64(text_or_empty() if group is None else group).alias("item"),
        zeroifnull(stored_size() if size is None else size)
        .cast("bigint")
        .alias("bytes"),
    )
    aggs = F.sum("bytes").alias("bytes"), count("*").alias("repeats")
    members = materialize(row_sizes.groupBy("key", "item").agg(*aggs), "shard-members")
    groups = materialize(members.groupBy("item").agg(aggs[0]), "shard-groups")
    assignments = _balance_shards(groups, groups.count(), shards, block_items_per_shard)

    members = materialize(
        lookup(members, assignments, ["item"]).drop("item", "bytes"), "shards"
    )
    block = shiftright("key.high", 64 - _SLOT_BLOCK_BITS)
    slots = scan_blocks(
        members, ["shard"], ["key"], block, {"end": RunningSum("repeats")}
    )
    first_slot = col("end") - col("repeats")
    last_slot = col("end") - 1
    batch_starts = sequence(first_slot, last_slot, lit(_DUPLICATE_BATCH_SIZE))
    batch_slots = sequence(
        "start", least(col("start") + _DUPLICATE_BATCH_SIZE - 1, last_slot)
    )
    batches = (
        join_distinct_rows(df, slots)
        .select("shard", "end", "repeats", "row")
        .select("shard", "end", explode(batch_starts).alias("start"), "row")
    )
    if not members.filter(col("repeats") > _DUPLICATE_BATCH_SIZE).isEmpty():
        batches = batches.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "start"
        )
    return unpack_rows(
        batches.withColumn("slot", explode(batch_slots)),
        shard=col("shard"),
        slot=col("slot"),
    )


def _balance_shards(
    items: DataFrame, max_items: int, shards: int, items_per_shard: int
) -> DataFrame:
    """Assign a `shard` to each `item`, balancing `bytes`. Expects at most `max_items` items."""
    num_blocks = max(math.ceil(max_items / (items_per_shard * shards)), 1)
    if num_blocks > 1:
        # The final level balances best when it gets a full block of small bundles.
        num_blocks = max(num_blocks, items_per_shard)

    def assign_bundles(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        first_bundle = block["block"][0].as_py() * shards
        bundles = [
            first_bundle + part
            for part in partition_by_differencing(block["bytes"].to_pylist(), shards)
        ]
        return block.drop_columns("block").append_column(
            "bundle", pa.array(bundles, pa.int64())
        )

    blocked = items.withColumn("block", pmod(xxhash64("item"), lit(num_blocks)))
    schema = "item bigint, bytes bigint, bundle bigint"
    bundled = materialize(
        blocked.groupBy("block").applyInArrow(assign_bundles, schema), "bundles"
    )
    if num_blocks == 1:
        return bundled.select("item", col("bundle").cast("int").alias("shard"))
    bundles = bundled.groupBy(col("bundle").alias("item")).agg(
        F.sum("bytes").alias("bytes")
    )
    assignments = _balance_shards(
        bundles, num_blocks * shards, shards, items_per_shard
    ).toDF("bundle", "shard")
    return lookup(bundled, assignments, ["bundle"]).select("item", "shard")


def partition_by_differencing(sizes: Sequence[int], num_parts: int) -> list[int]:
    """Assign each size to one of `num_parts` parts using the largest differencing method.

    Each size starts as its own partial partition. The two with the largest spread are merged,
    pairing heaviest parts with lightest, until one remains. Ties go to the earlier size.
    """
    # A partial partition lists its non-empty parts as (load, root member), lightest first.
    heap = [(-size, member, [(size, member)]) for member, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # Each partition's heaviest parts pair with the other's empty parts and stay unchanged.
        overlap = max(len(first) + len(second) - num_parts, 0)
        parts = first[overlap:] + second[overlap:]
        for (load, root), (other_load, other_root) in zip(
            first[:overlap], reversed(second[:overlap])
        ):
            parts.append((load + other_load, root))
            merges.append((root, other_root))
        parts.sort()
        min_load = parts[0][0] if len(parts) == num_parts else 0
        heapq.heappush(heap, (min_load - parts[-1][0], tiebreaker, parts))

    assignments = [0] * len(sizes)
    for part, (_, member) in enumerate(heap[0][2] if heap else ()):
        assignments[member] = part
    for root, other_root in reversed(merges):
        assignments[other_root] = assignments[root]
    return assignments


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each shard is written by many tasks. Reading its files in name order gives rows in `slot` order.
    """
    ordered = materialize(sharded, "sharded").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(output_dir)


def run_balance_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards, keeping identical texts together."""
    doc_sizes = read_table(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    return assign_shards(doc_sizes, group=col("text_hash"), size=col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
