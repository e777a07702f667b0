"""One-week-ahead demand forecasts per region and subcategory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    flatten,
    floor,
    lag,
    least,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    transform,
    try_element_at,
)

from shelfledger.functions.columns import all_not_null, null_to_zero
from shelfledger.functions.dates import date_literal
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.models.fitting import predict_units, with_features
from shelfledger.plans.movements import PRODUCT_KEYS, get_sales
from shelfledger.plans.products import get_joinable_products
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table

_SERIES_KEY = ["area", "smalllei"]
# The model's features are rolling means over the previous 1, 2, 4 and 13 weeks.
_LOOKBACK_WEEKS = (1, 2, 4, 13)
# Longer gaps in sales, such as the one after a clock-reset date, are treated as missing data rather than zero demand.
_QUIET_WEEKS = 52


def forecast_demand(
    goods: DataFrame,
    moves: DataFrame,
    first_week: date = date(2020, 10, 5),
    weeks: int = 12,
) -> DataFrame:
    """Return actual and forecast units for `weeks` weeks from `first_week` (a Monday), per series with prior sales.

    A single autoregressive model is fitted across all series on the sales before `first_week`. Each forecast uses
    only data from the preceding weeks.
    """
    history = _weekly_units(goods, moves, first_week, weeks)
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("week")
    rolling_features = {
        f"last_{lookback}": log1p(
            null_to_zero(
                avg("actual_units").over(series_window.rangeBetween(-lookback, -1))
            )
        )
        for lookback in _LOOKBACK_WEEKS
    }
    has_previous_week = lag("week").over(series_window).eqNullSafe(col("week") - 1)
    features = with_features(
        checkpoint(
            history.withColumns({**rolling_features, "has_past": has_previous_week})
        ),
        rolling_features,
    )
    training = features.filter(col("week") < 0)
    holdout = features.filter(col("week") >= 0)
    # Weeks without history pair all-zero features with sales and bias the model, so train on them only as a fallback.
    if not training.filter("has_past").isEmpty():
        training = training.filter("has_past")
    week_start = date_add(date_literal(first_week), col("week") * 7).alias("week_start")
    forecast = predict_units(
        training, holdout, "actual_units", "forecast_units", penalty=0.001
    )
    return forecast.select(*_SERIES_KEY, week_start, "actual_units", "forecast_units")


def _weekly_units(
    goods: DataFrame, moves: DataFrame, first_week: date, weeks: int
) -> DataFrame:
    """Aggregate weekly units for each series with sales before `first_week` (week 0).

    Missing weeks are zero-filled for up to `_QUIET_WEEKS` after each week with sales, and for `weeks` weeks from week 0.
    """
    subcategories = (
        get_joinable_products(goods)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.min("smalllei").alias("smalllei"))
    )
    week_index = floor(datediff("day", date_literal(first_week)) / 7).cast("int")
    fill_ranges = transform(
        map_keys("sold"),
        lambda sale_week: sequence(
            sale_week, least(sale_week + _QUIET_WEEKS, lit(weeks - 1))
        ),
    )
    return (
        get_sales(moves.filter(all_not_null("area")))
        .groupBy("area", *PRODUCT_KEYS, week_index.alias("week"))
        .agg(F.sum("units").alias("units"))
        .filter(col("week") < weeks)
        .join(subcategories.filter(all_not_null("smalllei")), PRODUCT_KEYS)
        .groupBy(*_SERIES_KEY, "week")
        .agg(F.sum("units").alias("units"))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.min("week").alias("began"),
            map_from_entries(collect_list(struct("week", "units"))).alias("sold"),
        )
        .filter(col("began") < 0)
        .withColumn(
            "week", explode(array_union(flatten(fill_ranges), lit(list(range(weeks)))))
        )
        .select(
            *_SERIES_KEY,
            "week",
            null_to_zero(try_element_at("sold", "week")).alias("actual_units"),
        )
    )


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report one-week-ahead unit sales forecasts per region and subcategory for the last twelve full weeks."""
    first_week = report_day - timedelta(weeks=12, days=report_day.isoweekday() % 7 - 1)
    return forecast_demand(
        read_table(spark, data_dir, "goods"),
        read_table(spark, data_dir, "stock_moves"),
        first_week,
    )
