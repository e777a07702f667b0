"""Distinct payer counts and household grouping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from shelfledger.functions.columns import all_not_null, null_to_zero
from shelfledger.functions.dates import month_start
from shelfledger.operators.graphs import group_linked_members
from shelfledger.plans.tender_lines import PAYER_COLUMN, get_dated_lines
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.tables import read_table, write_table

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_payer_sketches(tenders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of payers per store and month. Sketches from separate loads can be merged."""
    # Hash the payer first: the sketch ignores empty strings, which are valid payer IDs.
    sketch = hll_sketch_agg(xxhash64(PAYER_COLUMN), _HLL_LG_CONFIG_K)
    return (
        get_dated_lines(tenders.filter(all_not_null("store_code", PAYER_COLUMN)))
        .groupBy("store_code", month_start("sale_day").alias("month_start"))
        .agg(count("*").alias("line_count"), sketch.alias("sketch"))
    )


def estimate_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per store and month, per store, per month and overall. A null key means 'all'."""
    store_col, month_col = "store_code", "month_start"
    payer_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("payers")
    metrics = null_to_zero(F.sum("line_count")).alias("line_count"), payer_count
    subtotals = sketches.groupingSets(
        [[store_col, month_col], [store_col], [month_col]], store_col, month_col
    ).agg(*metrics)
    # Unlike a cube's grand total, a global aggregate returns one row even when the input is empty.
    return subtotals.unionByName(sketches.agg(*metrics), allowMissingColumns=True)


def households(tenders: DataFrame) -> DataFrame:
    """Group payers into households: the connected components of payers linked by jointly paid orders."""
    return group_linked_members(tenders, PAYER_COLUMN, ["order_unique_id"])


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write payer sketches and use them to estimate distinct payers per store and month, with totals."""
    sketches = build_payer_sketches(read_table(spark, data_dir, "tenders"))
    return estimate_payers(
        write_table(sketches, output or new_scratch_path(spark, "payer-summaries"))
    )


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payers into households based on jointly paid orders."""
    return households(read_table(spark, data_dir, "tenders"))
