"""Lookup join for enriching a large, possibly skewed fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a lookup `table` that has one row per key, using null-safe equality.

    There is no broadcast hint, because even the movie catalog grows with the service. Spark
    broadcasts `table` while it is under the session's broadcast threshold. Above that, it shuffles
    both sides and splits skewed partitions. Skew join handling requires both sides to come directly
    from a shuffle, which the null-safe comparison ensures even if `table` was just grouped by the
    same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return facts.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
