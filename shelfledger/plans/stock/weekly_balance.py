"""Weekly stock change and running balance per region and product."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    weekofyear,
    when,
)

from shelfledger.functions.columns import null_to_zero
from shelfledger.functions.dates import iso_year, week_start
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.movements import (
    PRODUCT_KEYS,
    get_valid_movements,
    parse_movements,
)
from shelfledger.plans.products import get_joinable_products, get_product_codes
from shelfledger.sources.tables import read_table

SERIES_KEYS = ["area", "smalllei", "typecolorid"]
CHANGE_SCHEMA = (
    "area string, smalllei string, typecolorid string, weekofyear int, sumstock bigint"
)
BALANCE_SCHEMA = f"{CHANGE_SCHEMA}, sumsumstock bigint"

_WEEKS_PER_YEAR = 53


def weekly_changes(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute the net change (sumstock) per region, subcategory, product code and ISO week number.

    The same week number in different years forms one group, and movements with an unparseable date are grouped under
    a null week. Movements without a matching product are dropped.
    """
    return _aggregate_changes("weekofyear", goods, _with_week_number(moves))


def weekly_balances(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Return `weekly_changes` with a running balance (sumsumstock) that starts from zero, with the null week first."""
    return _with_running_balance(
        _aggregate_changes(
            "weekofyear", goods, _with_week_number(moves), _repartition_by_hash
        ),
        "weekofyear",
    )


def sorted_weekly_balances(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Return `weekly_balances` sorted ascending by series and week, without an extra shuffle."""
    changes = _aggregate_changes(
        "weekofyear", goods, _with_week_number(moves), _repartition_by_range
    )
    return _with_running_balance(changes, "weekofyear").sortWithinPartitions(
        *SERIES_KEYS, "weekofyear"
    )


def calendar_balances(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute balances per calendar week, keeping years separate and forward-filling weeks without movements."""
    changes = _aggregate_changes(
        "monday",
        goods,
        get_valid_movements(moves).withColumn("monday", week_start("day")),
        _repartition_by_hash,
    )
    days_to_next = datediff(
        lead("monday").over(Window.partitionBy(*SERIES_KEYS).orderBy("monday")),
        "monday",
    )
    return (
        _with_running_balance(changes, "monday")
        .withColumn("quiet_days", null_to_zero(days_to_next - 7))
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days", lit(7))))
        .withColumn("week_start", date_add("monday", "days_later"))
        .select(
            *SERIES_KEYS,
            "week_start",
            iso_year("week_start").alias("iso_year"),
            weekofyear("week_start").alias("weekofyear"),
            when(col("days_later") == 0, col("sumstock"))
            .otherwise(0)
            .alias("sumstock"),
            "sumsumstock",
        )
    )


def _aggregate_changes(
    period: str,
    goods: DataFrame,
    movements: DataFrame,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate sumstock per series and period. `repartition` co-locates each series' rows for a downstream window."""

    def sum_by_series(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SERIES_KEYS, period).agg(
            F.sum("quantity").alias("sumstock")
        )

    # Pre-aggregating before the join reduces a high-volume product to one row per region and week, and turns duplicate
    # product listings into a multiplier. Only a join key that maps to very many codes can still cause skew.
    product_totals = movements.groupBy("area", *PRODUCT_KEYS, period).agg(
        F.sum("quantity").alias("quantity")
    )
    joined = lookup_join(
        get_product_codes(goods),
        product_totals,
        PRODUCT_KEYS,
        hot=HotKeys(get_joinable_products(goods), PRODUCT_KEYS),
    )
    weighted_totals = joined.select(
        *SERIES_KEYS, period, (col("quantity") * col("listings")).alias("quantity")
    )
    if repartition is None:
        return sum_by_series(weighted_totals)
    # A code normally identifies one product, so the second aggregation can share the window's shuffle. A placeholder
    # code used by many products must be aggregated before repartitioning to avoid skew.
    if HotKeys(goods, ["smalllei", "typecolorid"], weight=_WEEKS_PER_YEAR):
        return repartition(sum_by_series(weighted_totals))
    return sum_by_series(repartition(weighted_totals))


def _repartition_by_hash(rows: DataFrame) -> DataFrame:
    return rows.repartition(*SERIES_KEYS)


def _repartition_by_range(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(*SERIES_KEYS)


def _with_week_number(moves: DataFrame) -> DataFrame:
    return parse_movements(moves).withColumn("weekofyear", weekofyear("day"))


def _with_running_balance(changes: DataFrame, period: str) -> DataFrame:
    return changes.withColumn(
        "sumsumstock", F.sum("sumstock").over(cumulative_window(SERIES_KEYS, period))
    )


def weekly_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly stock change and running balance per region and product."""
    return weekly_balances(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )


def calendar_week_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock balance per ISO year and week, forward-filling weeks without movements."""
    return calendar_balances(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
