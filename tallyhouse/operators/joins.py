"""Joins that tolerate skewed join keys."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is below the session's threshold.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions
    across tasks. AQE only does this when each side has its own shuffle, so it would skip a side
    that was just grouped or joined on the same keys. To prevent that, the join condition also
    compares a hash of the keys, with a seed that varies between lookups.

    Null keys match each other only if ``match_nulls`` is set.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    seed = zlib.crc32(" ".join([how, *lookup_df.columns]).encode())
    conditions = [f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()]
    # Equal values of different types hash differently. "if" coerces both keys to a common type and is then optimised away.
    left_keys = ", ".join(
        f"if(true, {key}, {alias})" for key, alias in key_aliases.items()
    )
    right_keys = ", ".join(
        f"if(true, {alias}, {key})" for key, alias in key_aliases.items()
    )
    conditions.append(f"hash({seed}, {left_keys}) = hash({seed}, {right_keys})")
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())
