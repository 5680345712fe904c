from collections import Counter

import pytest

import corpus_pipeline
from playtrail.sources.scratch import materialize
from tests.llm.corpora import (
    BENCHMARK_COLUMNS,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
    write_table,
)
from tests.support import rows, values


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    languages = enumerate(["es", "da", "sv"] * 20)
    clean_rows = [
        (n, generate_text(n, 2000, lang), lang, f"source {n % 4}")
        for n, lang in languages
    ]
    question = generate_text("question", 20)
    bad_rows = [
        (100, clean_rows[0][1], "es", "mirror"),
        (101, clean_rows[3][1] + " more", "es", "mirror"),
        (102, f"{generate_text(102, 200)} {question}", "es", "forum"),
    ]
    corpus_dir = write_table(tmp_path, "benchmark", BENCHMARK_COLUMNS, [(1, question)])
    docs = with_conflicting_columns(
        documents(spark, clean_rows + bad_rows + make_edge_case_rows()[:-1])
    )
    input_dtypes = docs.dtypes
    id_counts = [Counter(values(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        id_counts.append(Counter(values(docs, "doc_id")))

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - language_filtered == Counter([900, 901, 902, 903, None])
    assert language_filtered - deduplicated == Counter([100, 101, 907, 907])
    assert deduplicated - decontaminated == Counter([102])
    assert mixed <= decontaminated + decontaminated and mixed != decontaminated
    assert sharded == mixed
    assert len(set(rows(docs, "shard", "slot"))) == mixed.total()


def test_cli_writes_shards_and_refuses_to_overwrite(spark, tmp_path, caplog):
    write_table(tmp_path, "benchmark", BENCHMARK_COLUMNS, [])
    corpus_dir = write_documents(
        tmp_path, [(n, generate_text(n % 20, 100), "es", "web") for n in range(30)]
    )
    argv = [corpus_dir, str(tmp_path / "shards")]
    corpus_pipeline.main(argv)
    assert "simhash_near_dedup: 20 rows" in caplog.messages
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    written_ids = values(spark.read.parquet(argv[1]), "doc_id")
    assert (len(written_ids), set(written_ids)) == (30, set(range(20)))


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    write_table(tmp_path, "benchmark", BENCHMARK_COLUMNS, [])
    result = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert result.isEmpty()
