import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm.licenses import (
    NOTICES,
    Notice,
    NoticeScanner,
    find_notices,
    run_license_notices,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_nulls_last, physical_plan, rows

LICENSE_PHRASE = "under the mit license"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_license_matches(text, notices=NOTICES):
    _, matches = NoticeScanner(notices).scan(text.encode())
    return [
        (label, edits, text[start:end]) for _, _, label, _, edits, start, end in matches
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.integers(0, 28), st.integers(0, 1), st.text("eu x", max_size=1))
    )
)
def test_min_edit_distance_matches_brute_force(mutations):
    text = f"so {LICENSE_PHRASE} too"
    for offset, num_deleted, inserted in mutations:
        text = text[:offset] + inserted + text[offset + num_deleted :]
    words = tokenize_words(text)
    spans = (
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    min_edits = min(
        (edit_distance(span, LICENSE_PHRASE) for span in spans),
        default=len(LICENSE_PHRASE),
    )
    matches = find_license_matches(text, [Notice("mit", LICENSE_PHRASE, 2)])
    assert [edits for _, edits, _ in matches] == [min_edits] * (min_edits <= 2)
    assert all(
        edit_distance(" ".join(tokenize_words(span)), LICENSE_PHRASE) == n
        for _, n, span in matches
    )


def test_span_offsets_refer_to_original_text():
    text = "😀 é... Apache  Licence,\nVersion 2.0; under the MPL license"
    assert find_license_matches(text) == [
        ("apache-2", 1, "Apache  Licence,\nVersion 2"),
        ("mpl", 0, "under the MPL license"),
    ]


def test_rejects_phrase_too_short_for_max_edit_distance():
    with pytest.raises(ValueError):
        NoticeScanner([Notice("short", "cc", 2)])


def test_report_counts_exact_base_notices_and_labels_all_matches(spark, tmp_path):
    corpus = [
        (1, "CC BY-NC cc by nc, under the MIT license"),
        (2, "thunder the mit license. All rights reserved"),
        (3, "cc by ncé, acc by nc"),
        (4, generate_text(4, 30_000) + " Apache License, Version 2.0"),
    ]
    report = run_license_notices(
        spark, write_documents(tmp_path, corpus + make_edge_case_rows())
    )
    no_match = (0, None, None, "", "", 0)
    unmatched_rows = [
        (doc_id, len(tokenize_words(text)), *no_match)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert rows(report.drop("spans")) == sort_nulls_last(
        [
            (1, 10, 3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1),
            (2, 7, 0, None, None, "", "all-rights-reserved,mit", 1),
            (3, 6, 0, None, None, "", "", 0),
            (4, 30_005, 1, 30_000, 30_000, "apache-2", "apache-2", 1),
            *unmatched_rows,
        ]
    )
    assert "Exchange" not in physical_plan(report)


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [(1, LICENSE_PHRASE)]))
    assert rows(find_notices(docs), "n_words", "result", "notices.label") == [
        (4, "mine", ["mit"])
    ]
    assert rows(find_notices(docs.limit(0))) == []
