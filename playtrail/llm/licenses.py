"""Fuzzy matching of short license notices, tolerant of typos and text extraction errors.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one exact
seed. A single Aho-Corasick pass finds the seeds of all phrases. Only the few words around each hit
are then verified with the `regex` library's fuzzy matching. The scan requires no shuffle.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
    transform,
)

from playtrail.llm.corpus import read_table
from playtrail.llm.rows import with_struct_fields
from playtrail.llm.text import WORD_NORMALIZATION_TABLE, map_texts


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int


# The most common notices. The corpus report counts their exact matches.
BASE_NOTICES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
)

# Similarly worded licenses are included so that one is not reported as a fuzzy match of another.
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache-1", "apache license version 1", 2),
    Notice("bsd", "under the bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("mpl", "under the mpl license", 1),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-nc", "under cc by nc", 1),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class _Match(NamedTuple):
    first_word: int
    end_word: int
    label: str
    phrase: str
    edits: int


_RESULT_SCHEMA = """n_words bigint, notices array<struct<first_word: bigint, end_word: bigint,
    label: string, phrase: string, edits: int, start: bigint, end: bigint>>"""


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")


class NoticeScanner:
    """Scans text for license notices using a prebuilt seed automaton and compiled patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._patterns, seed_index = {}, defaultdict(list)
        for label, phrase, max_edits in notices:
            phrase = _decode(
                b" ".join(phrase.encode().translate(WORD_NORMALIZATION_TABLE).split())
            )
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"the phrase of {label} must be longer than its allowed edits"
                )
            notice = Notice(label, phrase, max_edits)
            self._patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
            boundaries = (
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                seed_index[phrase[start:end]].append((notice, end - 1))
        if not seed_index:
            raise ValueError("a scan needs at least one notice")
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches. See `find_notices` for the match fields."""
        normalized = text.translate(WORD_NORMALIZATION_TABLE)
        words = normalized.split()
        line = _decode(b" ".join(words))
        candidates = {
            (notice, seed_end - end_in_phrase)
            for seed_end, occurrences in self._seeds.iter(line)
            for notice, end_in_phrase in occurrences
        }
        filtered = [pair for pair in candidates if self._is_near(line, *pair)]
        if not filtered:
            return len(words), []
        starts = [0, *accumulate(len(word) + 1 for word in line.split(" "))]
        matches = {
            match for pair in filtered for match in self._verify(line, starts, *pair)
        }
        spans = [word.span() for word in regex.finditer("[^ ]+", _decode(normalized))]
        return len(words), [
            (*match, spans[match.first_word][0], spans[match.end_word - 1][1])
            for match in _resolve_overlapping_matches(matches)
        ]

    def _is_near(self, line: str, notice: Notice, pos: int) -> bool:
        """Check for a fuzzy match of the phrase near `pos`, ignoring word boundaries."""
        start = pos - notice.max_edits
        end = pos + len(notice.phrase) + notice.max_edits
        return self._patterns[notice][-1].search(line[max(start, 0) : end]) is not None

    def _verify(
        self, line: str, starts: list[int], notice: Notice, pos: int
    ) -> Iterator[_Match]:
        """Yield whole-word matches near `pos`, each with its minimum edit count."""

        def words_starting_near(offset: int) -> range:
            slack = notice.max_edits
            return range(
                bisect_left(starts, offset - slack),
                bisect_right(starts, offset + slack),
            )

        for first in words_starting_near(pos):
            for end in words_starting_near(pos + len(notice.phrase) + 1):
                candidate = line[starts[first] : starts[end] - 1] if first < end else ""
                for edits, pattern in enumerate(self._patterns[notice]):
                    if pattern.fullmatch(candidate):
                        yield _Match(first, end, notice.label, notice.phrase, edits)
                        break


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Keep all exact matches, and fuzzy matches that overlap no better or earlier selection."""
    selected, covered_words = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        word_indices = range(match.first_word, match.end_word)
        if not match.edits or covered_words.isdisjoint(word_indices):
            selected.append(match)
            covered_words.update(word_indices)
    return sorted(selected)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words` and `notices`, the matches in text order, to the documents.

    Texts and phrases are normalized with `WORD_NORMALIZATION_TABLE` and their words joined by
    single spaces. Matches align to word boundaries. Each has a `label`, `phrase` and `edits`, a
    word range [`first_word`, `end_word`), and a code point range [`start`, `end`) in the original
    text. All offsets are zero-based. Every exact match is reported. A fuzzy match is dropped in
    favor of an overlapping match with fewer edits, with ties broken by earliest start. A text
    without words has no notices.
    """
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: map(NoticeScanner(notices).scan, texts), _RESULT_SCHEMA
        ),
    )


def _format_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, exact base notice matches and best similarity score."""
    notices = col("notices")
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        notices, lambda match: (match.edits == 0) & match.phrase.isin(phrases)
    )
    similarities = transform(
        notices, lambda match: 1 - match.edits / length(match.phrase)
    )
    spans = transform(
        notices, lambda match: concat_ws(":", match.label, match.start, match.end)
    )
    return find_notices(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(notices).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )
