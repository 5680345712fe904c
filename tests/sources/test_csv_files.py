import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from playtrail.errors import HeaderError
from playtrail.sources.csv_files import find_csv, find_files, read_csv
from tests.support import rows, write_csv, write_text

NAMES = ["a", "b"]


def read_all(spark, directory, **options):
    return read_csv(spark, find_csv(spark, str(directory), "*"), NAMES, **options)


def test_preserves_special_characters_and_row_order(spark, tmp_path, set_conf):
    rng = random.Random(1)
    # Generate synthetic values from characters that CSV parsers often mishandle.
    alphabet = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "#",
        "\t",
        "x",
        "한",
        "😀",
        "null",
    ]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in NAMES]
        for _ in range(400)
    ]
    write_csv(tmp_path / "plain +1.csv", NAMES, records)
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    write_csv(tmp_path / "packed.csv.gz", NAMES, records, line_end="\r\n")

    result = read_all(spark, tmp_path)
    result.require_header()
    assert rows(result.rows, "source_file", "row_id", *NAMES) == [
        (name, row_id, *record)
        for name in ("packed.csv.gz", "plain +1.csv")
        for row_id, record in enumerate(records, start=1)
    ]


@pytest.mark.parametrize("repeats", [1, 1000], ids=["whole", "cut"])
def test_line_endings_parse_consistently_across_size_and_compression(
    spark, tmp_path, set_conf, repeats
):
    cases = [
        ("a,b\r\n", "1,x\n2,y\n3,z\r\n", ["x", "y", "z"]),
        ("a,b\n", "1,x\r\n\n2,y\n", ["x", "y"]),
        ("a,b\n", "1,x\ry\n2,z\n", ["x\ry", "z"]),
        ("a,b\n", '1,"\r\n\n2,y\n"\r\n2,"z\r"\n', ["\r\n\n2,y\n", "z\r"]),
    ]
    expected = []
    for case_index, (header, body, cells) in enumerate(cases):
        for name in (f"{case_index}.csv", f"{case_index}.csv.gz"):
            write_text(tmp_path / name, header + body * repeats)
            records = [
                (str(n), cell) for n, cell in enumerate(cells, start=1)
            ] * repeats
            expected += [
                (name, n, False, *record) for n, record in enumerate(records, start=1)
            ]
    set_conf("spark.sql.files.maxPartitionBytes", 5003)
    assert (
        rows(read_all(spark, tmp_path).require_header().rows.drop("source_path"))
        == expected
    )


def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path):
    write_text(tmp_path / "file.csv", 'a,b\n1,"open\n2,y\n3,12" disc\n4,"x\ny"\n')
    actual = rows(read_all(spark, tmp_path).rows, "a", "is_malformed")
    assert actual == [("1", True), ("2", False), ("3", False), ("4", False)]


def test_directory_of_part_files_is_read_as_one_file(spark, tmp_path):
    for part, cells in enumerate(["xy", "", "z"]):
        write_csv(
            tmp_path / "big.csv" / f"part-{part}.csv",
            NAMES,
            [[cell, ""] for cell in cells],
        )
    result = read_all(spark, tmp_path)
    assert rows(result.rows, "row_id", "a") == [(1, "x"), (2, "y"), (3, "z")]
    assert rows(result.files.drop("source_path")) == [("big.csv", True, 3)]


@pytest.mark.parametrize(
    ("name", "cell"),
    [("big +1.csv", 'a, "b"'), ("big.csv", "two\nlines"), ("big.csv.gz", "packed")],
    ids=["cut at line ends", "line breaks", "gzip"],
)
def test_large_file_is_partitioned_and_preserves_row_order(
    spark, tmp_path, set_conf, name, cell
):
    set_conf("spark.sql.files.maxPartitionBytes", 20_000)
    records = [[str(row_id), cell] for row_id in range(1, 6001)]
    write_csv(tmp_path / name, NAMES, records)
    write_csv(tmp_path / "small.csv", NAMES, records[:1])

    result = read_all(
        spark, tmp_path, convert=lambda df: df.withColumn("task", spark_partition_id())
    ).require_header()
    assert rows(result.rows, "source_file", "row_id", *NAMES) == [
        *((name, int(row_id), row_id, text) for row_id, text in records),
        ("small.csv", 1, "1", cell),
    ]
    assert (
        result.rows.filter(col("source_file") == name).select("task").distinct().count()
        > 1
    )


@pytest.mark.parametrize(
    ("exact", "expected"),
    [
        (False, [(None, False), (None, False), (None, False), ("x", True)]),
        (True, [(None, False), ("", False), (None, True), ("x", True)]),
    ],
)
def test_empty_missing_and_extra_fields(spark, tmp_path, exact, expected):
    write_text(tmp_path / "file.csv", 'a,b\n1,\n2,""\n3\n4,x,y\n')
    actual = rows(
        read_all(spark, tmp_path, exact=exact).rows, "row_id", "b", "is_malformed"
    )
    assert [row[1:] for row in actual] == expected


def test_header_error_lists_every_invalid_file(spark, tmp_path):
    invalid_headers = {
        "swapped": "b,a",
        "upper": "A,b",
        "short": "a",
        "long": "a,b,c",
        "empty": "",
    }
    for name, header in {**invalid_headers, "sound": "﻿a,b"}.items():
        write_text(tmp_path / f"{name}.csv", header)
    with pytest.raises(HeaderError) as exc_info:
        read_all(spark, tmp_path).require_header()
    assert all(f"{name}.csv" in str(exc_info.value) for name in invalid_headers)
    assert "sound.csv" not in str(exc_info.value)


def test_headers_of_same_named_files_are_validated_separately(spark, tmp_path):
    write_text(tmp_path / "monday" / "file.csv", "a,b")
    write_text(tmp_path / "tuesday" / "file.csv", "b,a")
    with pytest.raises(HeaderError, match="tuesday"):
        read_csv(
            spark, find_files(spark, f"{tmp_path}/*/file.csv"), NAMES
        ).require_header()


def test_find_csv_raises_when_no_file_matches(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_csv(spark, str(tmp_path), "movies")
