"""Row-level helpers for DataFrames with arbitrary schemas.

Input columns are packed into a single `row` struct to avoid name collisions with temporary columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def record(**fields: Column) -> Column:
    """Build a struct from the given fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all columns into a `row` struct and add the given temporary columns."""
    columns = (value.alias(name) for name, value in temp_columns.items())
    return df.select(struct("*").alias("row"), *columns)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and append `results`, replacing any columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {**{name: col("row")[name] for name in names}, **results}
    return packed.select(*(value.alias(name) for name, value in columns.items()))


def once(expr: Column) -> Column:
    """Wrap a `select` expression so that the optimizer does not inline it into later uses."""
    return explode_outer(array(expr))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    packed = pack_rows(df, result=once(struct_expr))
    names = packed.schema["result"].dataType.names
    return unpack_rows(packed, **{name: col("result")[name] for name in names})


def row_hash(df: DataFrame) -> Column:
    """Return a 128-bit hash of the whole row as a struct of `high` and `low`."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = col(f"`{name.replace('`', '``')}`")
        hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [value if hashable else to_json(value), value.isNull()]
    return record(
        high=xxhash64(lit(1), *hash_inputs), low=xxhash64(lit(2), *hash_inputs)
    )


def join_distinct_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Pack and deduplicate `df`, then inner join to `other`, matching `row_hash` to its `key`.

    Duplicates are combined map-side before the shuffle. Joining on the hash's two fields avoids
    the second shuffle that a struct join key would need.
    """
    join_keys = ["high", "low"]
    distinct = (
        pack_rows(df, key=row_hash(df)).select("key.*", "row").dropDuplicates(join_keys)
    )
    return distinct.join(other.select("key.*", *other.drop("key").columns), join_keys)
