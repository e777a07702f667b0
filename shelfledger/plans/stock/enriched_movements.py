"""Base table for the stock reports: movements enriched with product and week, partitioned by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, weekofyear, xxhash64

from shelfledger.functions.dates import iso_year
from shelfledger.operators.joins import lookup_join
from shelfledger.plans.movements import PRODUCT_KEYS, parse_movements
from shelfledger.plans.products import get_joinable_products
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.tables import read_table, write_table

# Not every region name round-trips through a directory name, so partition by its hash and keep the name in the files.
_AREA_PARTITION_COLUMN = "area_hash"


def enrich_movements(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Join movements to products, returning one row per movement and matching product row."""
    joined = lookup_join(
        moves.select("area", "stockid", *PRODUCT_KEYS, "selldate", "numbian"),
        get_joinable_products(goods).select(*PRODUCT_KEYS, "smalllei", "typecolorid"),
        PRODUCT_KEYS,
    )
    return parse_movements(joined).select(
        "area",
        "stockid",
        "smalllei",
        "typecolorid",
        col("day").alias("sell_day"),
        iso_year("day").alias("iso_year"),
        weekofyear("day").alias("weekofyear"),
        "quantity",
    )


def write_partitioned_by_area(enriched: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by region and return it. Each task writes its own rows, which avoids a shuffle."""
    with_area_hash = enriched.withColumn(_AREA_PARTITION_COLUMN, xxhash64("area"))
    return write_table(with_area_hash, path, [_AREA_PARTITION_COLUMN]).drop(
        _AREA_PARTITION_COLUMN
    )


def read_area(spark: SparkSession, path: str, area: str | None) -> DataFrame:
    """Read one region from a table written by `write_partitioned_by_area`, using partition pruning."""
    partition_rows = spark.read.parquet(path).filter(
        col(_AREA_PARTITION_COLUMN) == xxhash64(lit(area))
    )
    return partition_rows.filter(col("area").eqNullSafe(area)).drop(
        _AREA_PARTITION_COLUMN
    )


def enriched_movements_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the stock movements enriched with product, subcategory and week."""
    enriched = enrich_movements(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
    return write_partitioned_by_area(
        enriched, output or new_scratch_path(spark, "enriched-movements")
    )
