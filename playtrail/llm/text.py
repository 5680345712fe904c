"""Text and tokenization helpers for column expressions and Python UDFs."""

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# `bytes.translate` table for UTF-8: lowercases A-Z and replaces non-alphanumeric ASCII with
# spaces. Splitting the result on spaces gives normalized words.
WORD_NORMALIZATION_TABLE = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the `words` in the text."""
    return size(words(text)).cast("bigint")


def map_texts(func: Callable[[Iterator[bytes]], Iterable], return_type: str) -> Column:
    """Apply a Python function to `text_or_empty()`, one Arrow batch at a time.

    `func` takes the batch's texts as UTF-8 bytes and returns one `return_type` value per text.
    Batches are held off-heap in both the JVM and the Python worker, so this sets a low Arrow batch
    size limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_CONFIG_KEY, conf.get(_ARROW_BATCH_CONFIG_KEY, None) or _BATCH_BYTES
    )
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(text.as_py() for text in texts)), arrow_type)

    return map_batch(text_or_empty().cast("binary"))
