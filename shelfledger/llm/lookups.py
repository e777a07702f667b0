"""Helpers for joining results for a subset of documents back to the full table."""

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from shelfledger.sources.scratch import materialize

BROADCAST_ROWS_SETTING = "spark.shelfledger.broadcastLookupRows"
_DEFAULT_BROADCAST_ROWS = 250_000


def row_key() -> Column:
    """Return a key that distinguishes documents even if doc_id is null or duplicated. Sorts by doc_id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table of narrow, fixed-width rows for a join, counting the rows in the same pass.

    Tables with up to `spark.shelfledger.broadcastLookupRows` rows are broadcast to avoid shuffling the document text.
    Larger tables use a regular shuffle join.
    """
    max_broadcast_rows = int(
        lookup.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
        )
    )
    observation = Observation()
    materialized = materialize(lookup.observe(observation, count("*").alias("rows")))
    return (
        broadcast(materialized)
        if observation.get["rows"] <= max_broadcast_rows
        else materialized
    )


def join_by_row_key(docs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, str]:
    """Left join `lookup` on its `row` key as a uniquely named struct column. Return the result and the column name."""
    key_col, struct_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "values")
    )
    # Precompute the join key so that the text column is pruned before the shuffle if it is unused downstream.
    keyed_docs = docs.withColumn(key_col, row_key())
    packed_lookup = lookup.select(struct("*").alias(struct_col))
    return (
        keyed_docs.join(
            packed_lookup, col(key_col) == col(struct_col)["row"], "left"
        ).drop(key_col),
        struct_col,
    )
