"""Equi-joins that handle null keys, hot keys, and inputs too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from shelfledger.operators.hot_keys import HotKeys
from shelfledger.session import get_shuffle_partitions

_SALT = "_salt"
# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
    broadcast: bool = True,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `facts` to avoid skew.

    If a side fits within `spark.sql.autoBroadcastJoinThreshold`, Spark is left to broadcast it. Otherwise, hot-key
    rows are salted by their values and partition id, so duplicate rows are distributed too and task retries produce
    the same salts. Only the lookup rows of hot keys are replicated. Prune unneeded columns from `facts` first.

    Pass `hot` when the hot keys are cheaper to detect in a table upstream of `facts`. Pass `broadcast=False` when a
    side is exploded: Spark estimates its size from the rows before the explode, regardless of the fan-out.
    """
    hot = HotKeys(facts, keys) if hot is None else hot
    broadcast_sides = (lookup, facts) if how == "inner" else (lookup,)
    if not (broadcast and any(map(_fits_broadcast_threshold, broadcast_sides))) and hot:
        num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
        salt = pmod(F.hash(spark_partition_id(), *facts.columns), num_salts)
        facts = facts.withColumn(_SALT, when(hot.matches, salt).otherwise(0))
        lookup = lookup.withColumn(
            _SALT,
            explode(sequence(lit(0), when(hot.matches, num_salts - 1).otherwise(0))),
        )
        keys = [*keys, _SALT]
    if not broadcast:
        lookup = lookup.hint("merge")
    joined = (
        null_safe_join(facts, lookup, keys, how)
        if null_safe
        else facts.join(lookup, list(keys), how)
    )
    return joined.drop(_SALT)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions, so a small file isn't exploded in a single task."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all of its columns, using null-safe equality."""
    return null_safe_join(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def _fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Apply the planner's auto-broadcast size check, which PySpark doesn't expose."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
