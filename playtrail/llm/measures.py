"""Counts that describe a text, as built-in expressions that need no shuffle.

Each takes a text that is not null. None costs more than sorting the text's words.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from playtrail.functions.evaluation import evaluate_once
from playtrail.llm.rows import record
from playtrail.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, word_count, words

REPEAT_WINDOW = 8


def _char_counter(characters: str) -> Callable[[Column], Column]:
    """Counts the code points of a regular expression's character class."""
    return lambda text: regexp_count(text, lit(characters))


def word_chars(text: Column) -> Column:
    """The code points in words."""
    return length(regexp_replace(text, f"{WHITESPACE_PATTERN}+", ""))


def distinct_words(text: Column) -> Column:
    """The different words, told apart by case and punctuation too."""
    return size(array_distinct(words(text)))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def line_count(text: Column) -> Column:
    """The lines that have a word."""
    return size(_non_blank_lines(text))


def duplicate_lines(text: Column) -> Column:
    """The lines that have a word and equal an earlier line."""
    return evaluate_once(
        _non_blank_lines(text), lambda seen: size(seen) - size(array_distinct(seen))
    )


def _word_ngrams(text: Column) -> Column:
    """All runs of `REPEAT_WINDOW` words, joined by single spaces."""
    spaced = regexp_replace(concat(lit(" "), text), f"{WHITESPACE_PATTERN}+", " ")
    # Looking ahead lets matches overlap, and is quicker than slicing an array of words.
    window = " ".join(["[^ ]++"] * REPEAT_WINDOW)
    return regexp_extract_all(spaced, lit(f" (?=({window}))"), 1)


def _duplicate_ngram_starts(ordered: Column) -> Column:
    """Of windows sorted by their `words`, the `start` of those that equal a neighbour."""

    def is_repeated(window: Column, place: Column) -> Column:
        before, after = (get(ordered, place + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """The words in windows at rising starts. Each counts up to the next, and the last in full."""
    gaps = transform(starts, lambda start, place: get(starts, place + 1) - start)
    width = lit(REPEAT_WINDOW)
    return aggregate(gaps, lit(0), lambda total, gap: total + least(gap, width))


def repeated_words(text: Column) -> Column:
    """The words in any window of `REPEAT_WINDOW` words that occurs more than once in the text."""

    def count(windows: Column) -> Column:
        numbered = transform(
            windows, lambda window, start: record(words=window, start=start)
        )
        starts = evaluate_once(sort_array(numbered), _duplicate_ngram_starts)
        covered = evaluate_once(starts, _count_covered_words)
        # Most texts repeat nothing, which a hash set shows without sorting.
        return when(size(array_distinct(windows)) < size(windows), covered).otherwise(0)

    return evaluate_once(_word_ngrams(text), count)


METRICS = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_distinct_words": distinct_words,
    "n_repeat_words": repeated_words,
    "n_lines": line_count,
    "n_dup_lines": duplicate_lines,
    "n_symbols": _char_counter("[#*$%&|<>]"),
    "n_capitals": _char_counter(r"\p{Lu}"),
    "n_digits": _char_counter("[0-9]"),
    "n_stops": _char_counter("[.?。]"),
    "n_exclamations": _char_counter("!"),
    # Control codes, and the character that decoders put in place of invalid bytes.
    "n_garbled": _char_counter(r"[\x00-\x08\x0E-\x1F\x{FFFD}]"),
}


def compute_metrics(text: Column, names: Iterable[str]) -> Column:
    """Some `MEASURES` of a text, as a struct."""
    return record(**{name: METRICS[name](text).cast("bigint") for name in names})


def ratio(part: Column, whole: Column | int = 1) -> Column:
    """One count per another, where a `whole` of nothing counts as one."""
    return part / greatest(lit(whole), lit(1))
