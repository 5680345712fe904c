from decimal import Decimal

import pytest

from playtrail.ingest.summaries import load_summary_files, load_summary_lines
from playtrail.schemas import ENGAGEMENT, HEATMAP
from tests.support import day, make_input_df, rows, values, write_text


def write_summary_csv(output_dir, name, *lines):
    return write_text(
        output_dir / f"{name}.csv", "\n".join(["the header is not checked", *lines])
    )


def test_invalid_deliveries_leave_table_unchanged(spark, tmp_path, warehouse, caplog):
    valid_path = write_summary_csv(
        tmp_path, "a", '1,"x,\n""y""","", 0 ,+3,T', "1,,,1,4,0"
    )
    load_summary_files(spark, [valid_path], HEATMAP, warehouse)

    # Synthetic invalid rows: too few fields, too many, duplicate key, missing count, overflow.
    invalid_lines = [
        "2,,,1,1",
        "2,,,1,1,t,",
        "02,,,0,9,t",
        "2,,,1,,t",
        "2,,,2147483648,1,t",
    ]
    paths = [
        write_summary_csv(tmp_path, f"b{i}", "2,,,0,1,t", line)
        for i, line in enumerate(invalid_lines)
    ]
    report = load_summary_files(spark, paths, HEATMAP, warehouse)

    assert rows(report, "row_count", "is_valid") == [(2, False)] * len(invalid_lines)
    assert all(path in caplog.text for path in paths)
    assert rows(warehouse.read(HEATMAP)) == [
        (1, 'x,\n"y"', "", 0, 3, True),
        (1, None, None, 1, 4, False),
    ]


@pytest.mark.parametrize(
    ("table", "form"),
    [(HEATMAP, "3,{},,0,1,{}"), (ENGAGEMENT, "1,3,{},,,,,,,{}")],
    ids=["heatmap", "engagement"],
)
def test_file_and_line_loaders_reject_same_malformed_records(
    spark, tmp_path, warehouse, table, form
):
    # Synthetic malformed records: a blank line, an unclosed quote, and text after a closing quote.
    records = [
        form.format("kept", "t"),
        "",
        form.format("", '"t'),
        form.format('"a"b', "t"),
    ]
    paths = [
        write_summary_csv(tmp_path, i, record, "") for i, record in enumerate(records)
    ]
    deliveries = [
        (day(i), f"{table.name}.csv", record) for i, record in enumerate(records)
    ]
    lines = make_input_df(
        spark, "summary_csv_lines", "delivered_on source_file csv_line", deliveries
    )
    for loader, args in (
        (load_summary_files, (spark, paths)),
        (load_summary_lines, (lines,)),
    ):
        report = loader(*args, table, warehouse)
        assert rows(report, "row_count", "is_valid") == [(1, False)] * 3 + [(1, True)]
        assert values(warehouse.read(table), "movie_title") == ["kept"]


def test_latest_valid_delivery_overwrites_table_even_if_empty(
    spark, tmp_path, warehouse
):
    paths = [
        write_summary_csv(tmp_path, "b", "1,2,,,3,0.99995,,4.25,true,"),
        write_summary_csv(tmp_path, "a", "9,9,,,,,,,,"),
        write_summary_csv(tmp_path, "c", "9,9,,,,10,,,,"),
    ]
    load_summary_files(spark, paths, ENGAGEMENT, warehouse)
    assert rows(warehouse.read(ENGAGEMENT)) == [
        (1, 2, None, None, 3, Decimal(1), None, Decimal("4.3"), True, None)
    ]
    load_summary_files(spark, [write_summary_csv(tmp_path, "d")], ENGAGEMENT, warehouse)
    assert warehouse.count(ENGAGEMENT) == 0
