"""Small synthetic corpora and helpers for the LLM tests."""

import random
import re

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
BENCHMARK_COLUMNS = {"item_id": "bigint", "text": "string"}

# Synthetic languages. Syllable overlap is high within a language family and low across families.
SYLLABLES = {
    "da": "sk en er et ig af øj æg de",
    "sv": "sk en er et ig av öj äg de",
    "es": "la os ar co mi ción ll ñ de",
    "pt": "la os ar co mi ção lh nh de",
    "it": "la os ar co mi zione gl gn de",
    "xx": "ку ми да ро ст ый",
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size count draw rank found result fingerprint component score spans shard slot start "
    "copies target known reason of proposed n_words label item Kept odd.name"
).split()


def generate_text(seed, num_words, language="es"):
    """Generate sentences of random words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows():
    """Return rows covering nulls, empty, blank and very long texts, and duplicate IDs and rows."""
    duplicate_row = (907, generate_text("repeated", 40), "es", "web")
    return [
        (900, None, "es", "web"),
        (901, "", None, "web"),
        (902, " \t\r\n\x0b\x0c", "da", None),
        (903, "12 34 !!", "da", "numbers"),
        (None, generate_text("no id", 30), "es", "web"),
        (None, None, None, None),
        (905, generate_text("long", 30_000), "es", "books"),
        (906, generate_text("one", 25), "es", "web"),
        (906, generate_text("other", 25, "da"), "da", "Web"),
        duplicate_row,
        duplicate_row,
        duplicate_row,
        (-(2**63), "É\x00😀 ÄB\u00a0c\u2028d \x1c \x85", "pt", "😀"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from tuples, which may omit trailing values."""
    return make_df(spark, DOCUMENT_COLUMNS, rows)


def with_conflicting_columns(docs):
    """Add a constant string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_table(corpus_dir, name, columns, rows):
    """Write tuples as a Parquet table in `corpus_dir` and return the directory path."""
    table = make_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def write_documents(corpus_dir, rows):
    """Write the `documents` table to `corpus_dir` and return the directory path."""
    return write_table(corpus_dir, "documents", DOCUMENT_COLUMNS, rows)


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
