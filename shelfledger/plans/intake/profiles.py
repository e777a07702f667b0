"""Source data profiling: column statistics, hot keys and unmatched join keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null, null_to_zero, sum_where
from shelfledger.functions.numbers import parse_integer
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.joins import null_safe_join
from shelfledger.plans.movements import PRODUCT_KEYS
from shelfledger.plans.products import get_joinable_products
from shelfledger.sources.layouts import CSV_EXPORTS
from shelfledger.sources.tables import read_table


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts, maximum length and mode for every column of every table.

    Each table is scanned once. Values are compared as strings, and ties for the mode resolve to the smallest value.
    """
    value, row_count = col("value"), col("rows")
    return (
        reduce(
            DataFrame.unionByName,
            (_value_counts(table_name, df) for table_name, df in tables.items()),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_where(value.isNull(), row_count).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), struct(-row_count, value)))["value"].alias(
                "top_value"
            ),
            null_to_zero(F.max(when(value.isNotNull(), row_count))).alias("top_count"),
        )
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    exploded_values = posexplode(
        array(*(df[column].cast("string") for column in df.columns))
    ).alias("index", "value")
    counts = (
        df.select(exploded_values)
        .groupBy("index", "value")
        .agg(count("*").alias("rows"))
    )
    # Add a zero count per column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("index"), lit(0).alias("rows")
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True).select(
        lit(table_name).alias("table_name"),
        lit(df.columns)[col("index")].alias("column_name"),
        "value",
        "rows",
    )


def find_dominant_styles(moves: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find styles that account for at least 1 / `share_denominator` of a region's movements in a booking month.

    At most `share_denominator` styles can reach that share, so only each group's top counts are joined to its total.
    The counts are exact, which is cheaper here than using a sketch.
    """
    group_keys = ["area", "sellmonth"]
    counts = (
        moves.filter(all_not_null("kuanid"))
        .groupBy(*group_keys, "kuanid")
        .agg(count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("estimated_rows").alias("group_rows")
    )
    top_styles = top_n_per_group(
        counts, group_keys, [desc("estimated_rows"), "kuanid"], limit=share_denominator
    )
    return null_safe_join(top_styles, totals, group_keys).filter(
        col("estimated_rows") * share_denominator >= col("group_rows")
    )


def audit_product_keys(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Find product keys that are unknown ('no_product'), unused ('no_movement') or duplicated ('multiplied').

    `report_error` is the error, in units, that the key causes in the weekly report.
    """
    listings = get_joinable_products(goods).select(
        *PRODUCT_KEYS, lit(True).alias("listing")
    )
    movements = moves.select(
        *PRODUCT_KEYS,
        lit(False).alias("listing"),
        parse_integer("numbian").alias("quantity")
    )
    goods_rows = col("goods_rows")
    finding = (
        when(goods_rows == 0, "no_product")
        .when(col("movement_rows") == 0, "no_movement")
        .when(goods_rows > 1, "multiplied")
    )
    return (
        movements.unionByName(listings, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            count_if("listing").alias("goods_rows"),
            count_if(~col("listing")).alias("movement_rows"),
            null_to_zero(F.sum("quantity")).alias("net_quantity"),
        )
        .select(
            *PRODUCT_KEYS,
            finding.alias("finding"),
            "goods_rows",
            "movement_rows",
            "net_quantity"
        )
        .filter(all_not_null("finding"))
        .withColumn("report_error", col("net_quantity") * (goods_rows - 1))
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four CSV sources."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in CSV_EXPORTS}
    )


def approx_dominant_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report styles that make up at least one percent of a region's stock movements in a booking month."""
    return find_dominant_styles(read_table(spark, data_dir, "stock_moves"))


def goods_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched and duplicate product keys, which can make the stock report drop or duplicate movements."""
    return audit_product_keys(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
