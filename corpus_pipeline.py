"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage consumes the full output of the previous one. All stages preserve the document schema
except the last, which adds `shard` and `slot`. Empty input produces empty output.

Usage: `python corpus_pipeline.py CORPUS SHARDS`.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtrail.llm.corpus import is_for_training, read_table
from playtrail.llm.decontamination import drop_contaminated
from playtrail.llm.languages import fit_language_model, filter_by_language_score
from playtrail.llm.mixing import mix
from playtrail.llm.sharding import assign_shards, write_shards
from playtrail.llm.simhash import drop_near_duplicates
from playtrail.session import build_session
from playtrail.sources.filesystem import Location
from playtrail.sources.scratch import materialize

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(is_for_training()))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire short item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, using each row at most twice and preserving ids."""
    return mix(docs)


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique slot in one of eight shards, balanced by size in bytes."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows", name, docs.count())
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Process a corpus into a new directory of shards, logging the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="a folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument(
        "shards", help="the folder to create, with one subfolder per shard"
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("playtrail corpus pipeline")
    if Location(spark, args.shards).exists():
        parser.error(f"{args.shards} exists already")
    write_shards(run(spark, args.corpus), args.shards)


if __name__ == "__main__":
    main()
