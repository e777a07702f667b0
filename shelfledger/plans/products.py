"""Views of the product table, keyed by the join keys that movements use: kuanid and color.

The table can contain duplicate keys. Stock reports count a movement once per matching row, as the weekly export always
has; sales reports deduplicate to one row per key to avoid double-counting sales.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count

from shelfledger.functions.columns import all_not_null
from shelfledger.operators.groups import top_n_per_group
from shelfledger.plans.movements import PRODUCT_KEYS
from shelfledger.sources.layouts import GOODS_COLUMNS, get_leading_columns


def get_joinable_products(goods: DataFrame) -> DataFrame:
    """Return product rows with non-null join keys, renaming `typeid` to `kuanid` to match movements."""
    return goods.withColumnRenamed("typeid", "kuanid").filter(
        all_not_null(*PRODUCT_KEYS)
    )


def get_product_codes(goods: DataFrame) -> DataFrame:
    """Return the distinct subcategory and product code pairs per key, with their row count as `listings`."""
    return (
        get_joinable_products(goods)
        .groupBy(*PRODUCT_KEYS, "smalllei", "typecolorid")
        .agg(count("*").alias("listings"))
    )


def build_product_master(goods: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the `attributes` of the first row in column-by-column string order, nulls last."""
    sort_keys = [
        asc_nulls_last(name)
        for name in get_leading_columns(GOODS_COLUMNS, attributes)
        if name not in ("typeid", "color")
    ]
    return top_n_per_group(
        get_joinable_products(goods), PRODUCT_KEYS, sort_keys
    ).select(*PRODUCT_KEYS, *attributes)
