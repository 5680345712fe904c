"""Candidate span generation and feature extraction for PII detection.

Uses only built-in expressions over per-row arrays. Every pattern runs in linear time without stack
growth: quantifiers are possessive or bounded, and a match cannot restart inside a long run.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    concat,
    conv,
    flatten,
    floor,
    forall,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    sqrt,
    substr,
    transform,
    when,
    zip_with,
)

from playtrail.functions.evaluation import evaluate_once
from playtrail.llm.rows import record

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

# Context keywords that indicate PII, and keywords that indicate some other number or code.
_PERSONAL_CUES = (
    "account|acct|address|amex|bank|call|card|cell|client|contact|e?mail|fax|from|host|iban|ip|"
    "mastercard|mobile|pay|phone|reach|security|ssn|tel|telefon|telephone|visa|write"
)
_NON_PERSONAL_CUES = (
    "batch|build|chapter|checksum|code|id|invoice|isbn|item|look|mac|model|order|part|price|ref|"
    "release|section|serial|sku|ticket|time|timestamp|total|tracking|version"
)
_CONTEXT_CHARS = 32
_CHUNK_CHARS = 256
_LIST_SEPARATORS = (" ", ",", "/")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _count(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def luhn_remainder(value: Column) -> Column:
    """Compute the Luhn checksum (mod 10) of a value's digits; 0 for a valid card number."""
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        _array_sum(
            transform(weighted, lambda term: when(term > 9, term - 9).otherwise(term))
        )
        % 10
    )


def iban_remainder(value: Column) -> Column:
    """Compute the IBAN checksum (mod 97) of a value; 1 for a valid IBAN."""
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )


def _is_ip(value: Column) -> Column:
    return forall(F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return _count(value, "[0-9]").between(14, 19) & (luhn_remainder(value) == 0)


def _is_phone(value: Column) -> Column:
    return _count(value, "[0-9]").between(10, 15)


class CandidateGenerator(NamedTuple):
    """Generates candidate spans of one kind from the leftmost non-overlapping `pattern` matches.

    It runs only on texts that pass the prefilter named by `clue`, as any text with a match does.
    A match that passes `is_certain` is a base span: it counts as PII regardless of the model score.
    """

    kind: str
    clue: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


def _with_token_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it cannot match inside a longer word or number."""
    return f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_MAILBOX = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"
_OBFUSCATED_AT_PATTERN = r"(?: ?\[at\] ?| ?\(at\) ?| at )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?\[dot\] ?| ?\(dot\) ?| dot |\.)"
_PREFILTERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "colon": lambda text: text.contains(":"),
    "spelled": lambda text: (
        text.contains("[at]")
        | text.contains("(at)")
        | text.rlike(f" at {_HOST}++{_OBFUSCATED_DOT_PATTERN}{_HOST}")
    ),
}

GENERATORS = (
    # \G allows an address to start exactly where the previous match ended.
    CandidateGenerator(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_HOST}++(?:\.{_HOST}++)++",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?+[0-9])++", _is_card),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        "spelled",
        f"(?<!{_MAILBOX}){_MAILBOX}++{_OBFUSCATED_AT_PATTERN}{_HOST}++(?:{_OBFUSCATED_DOT_PATTERN}{_HOST}++)++",
    ),
    CandidateGenerator(
        "ip",
        "colon",
        _with_token_boundaries("[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
    ),
    CandidateGenerator("card", "digit", _with_token_boundaries("[0-9]{13,19}")),
    CandidateGenerator(
        "card",
        "digit",
        _with_token_boundaries(r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?"),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        ),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        _with_token_boundaries(r"[+0][0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}"),
    ),
    CandidateGenerator(
        "ssn", "digit", _with_token_boundaries("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}")
    ),
    CandidateGenerator(
        "iban",
        "digit",
        _with_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
        ),
    ),
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums, using blocks of size sqrt(n) to avoid quadratic cost."""
    block_size = ceil(sqrt(size(numbers) + 1)).cast("int")
    block_starts = sequence(lit(0), size(numbers), block_size)

    def accumulate_block(block: Column, offset: Column) -> Column:
        return transform(
            block, lambda _, i: offset + _array_sum(F.slice(block, 1, i + 1))
        )

    blocks = transform(
        block_starts, lambda start: F.slice(numbers, start + 1, block_size)
    )
    offsets = transform(
        block_starts, lambda start: _array_sum(F.slice(numbers, 1, start))
    )
    return flatten(zip_with(blocks, offsets, accumulate_block))


def chunk_text(text: Column) -> Column:
    """Split a text into chunks for `slice_chunked_text`.

    Spark locates a code point by scanning from the start of a string, so chunks slice faster.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def slice_chunked_text(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code point range [`start`, `end`) of a text split by `chunk_text`."""
    first, last = (floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    joined = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substr(joined, start % _CHUNK_CHARS + 1, end - start)


def _is_base_match(generator_id: Column, value: Column) -> Column:
    checks = [(i, gen.is_certain) for i, gen in enumerate(GENERATORS) if gen.is_certain]
    return coalesce(
        *(when(generator_id == i, check(value)) for i, check in checks), lit(False)
    )


def _locate_spans(split: Column, chunks: Column) -> Column:
    """Build spans from one generator's matched `values` and the `gaps` of text around them."""
    generator_id = split["generator"]
    values = split["values"]
    gaps = split["gaps"]
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )

    def build_span(end: Column, i: Column) -> Column:
        start = end - length(values[i])
        return record(
            start=start,
            kind=lit([KINDS.index(gen.kind) for gen in GENERATORS])[generator_id],
            end=end,
            base=_is_base_match(generator_id, values[i]),
            value=values[i],
            before=slice_chunked_text(
                chunks, greatest(start - _CONTEXT_CHARS, lit(0)), start
            ),
            after=slice_chunked_text(chunks, end, end + _CONTEXT_CHARS),
            follows_item=(i > 0) & gaps[i].isin(*_LIST_SEPARATORS),
            precedes_item=(i + 1 < size(values)) & gaps[i + 1].isin(*_LIST_SEPARATORS),
        )

    return transform(evaluate_once(segment_lengths, _prefix_sums), build_span)


def generate_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators, sorted by `start` and `kind`.

    Spans may overlap and are not deduplicated. `kind` is an index into `KINDS`. Each span also has
    an `end`, a `base` flag, its `value`, and up to `_CONTEXT_CHARS` of context `before` and `after`
    it. `follows_item` and `precedes_item` indicate that only a list separator lies between the span
    and the previous or next match from the same generator.
    """

    def split_by_pattern(generator_id: int, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            split = record(
                generator=lit(generator_id), values=values, gaps=F.split(text, pattern)
            )
            return when(size(values) > 0, split)

        return evaluate_once(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    def run_generators(flags: Column) -> Column:
        generators = enumerate(GENERATORS)
        return array(
            *(
                when(flags[gen.clue], split_by_pattern(i, gen.pattern))
                for i, gen in generators
            )
        )

    def build_spans(splits: Column) -> Column:
        def locate_all(chunks: Column) -> Column:
            return flatten(
                transform(splits, lambda split: _locate_spans(split, chunks))
            )

        return evaluate_once(when(size(splits) > 0, chunk_text(text)), locate_all)

    results = evaluate_once(
        record(**{name: prefilter(text) for name, prefilter in _PREFILTERS.items()}),
        run_generators,
    )
    return sort_array(evaluate_once(array_compact(results), build_spans))


def features(span: Column) -> list[Column]:
    """Extract numeric format and context features from a candidate span."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    format_features = [
        *(span["kind"] == i for i in range(len(KINDS))),
        length(value),
        *(
            _count(value, pattern)
            for pattern in ("[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", r"\.", ":")
        ),
        F.ascii(value),
        value.rlike(r"[(\[]"),
        value.rlike(r" at [0-9]++\.[0-9]"),
        value.rlike("::|[0-9a-fA-F]{3}:"),
        value.rlike("(?:^|[./-])(?:19|20)[0-9]{2}(?:$|[ ./-])"),
        luhn_remainder(value) == 0,
        iban_remainder(value) == 1,
    ]
    # Adjacent digits suggest the span is part of a longer number, unless they are a list item.
    may_extend_left = ~span["follows_item"]
    may_extend_right = ~span["precedes_item"]
    context_features = [
        before.rlike(rf"(?i)\b(?:{_PERSONAL_CUES})\b"),
        before.rlike(rf"(?i)\b(?:{_NON_PERSONAL_CUES})\b"),
        may_extend_left & before.rlike("[0-9A-Z][.,:/-]$|[#$€£=/_+]$"),
        may_extend_left & before.rlike("[0-9)] $"),
        may_extend_right & after.rlike("^[.,:/-][0-9A-Z]|^[%_]"),
        may_extend_right & after.rlike("^ [0-9]{1,8}(?![0-9])"),
    ]
    return [feature.cast("double") for feature in (*format_features, *context_features)]
