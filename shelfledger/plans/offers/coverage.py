"""Gap and overlap detection for the validity periods of a campaign's offers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    inline,
    lead,
    lit,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null
from shelfledger.functions.dates import date_literal
from shelfledger.operators.ordered import cumulative_window
from shelfledger.sources.tables import read_table


def find_gaps_and_overlaps(offers: DataFrame) -> DataFrame:
    """Find the date ranges within each campaign that have no valid offer ('gap') or more than one ('overlap').

    Ranges are inclusive, and null bounds default to `date.min` and `date.max`. A sweep line avoids a self-join: each
    offer contributes +1 to a running sum on its start date and -1 on the day after its end date.
    """
    start = coalesce("valid_from", date_literal(date.min))
    end = coalesce("valid_to", date_literal(date.max))
    start_event = struct(start.alias("first_day"), lit(1).alias("change"))
    end_event = struct(date_add(end, 1).alias("first_day"), lit(-1).alias("change"))
    next_change_date = lead("first_day").over(
        Window.partitionBy("activity_id").orderBy("first_day")
    )
    return (
        offers.filter(all_not_null("activity_id") & (start <= end))
        .select("activity_id", inline(array(start_event, end_event)))
        .groupBy("activity_id", "first_day")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .select(
            "activity_id",
            "first_day",
            date_sub(next_change_date, 1).alias("last_day"),
            F.sum("change")
            .over(cumulative_window(["activity_id"], "first_day"))
            .alias("valid_offers"),
        )
        .filter(all_not_null("last_day") & (col("valid_offers") != 1))
        .withColumn(
            "finding", when(col("valid_offers") == 0, "gap").otherwise("overlap")
        )
    )


def campaign_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps and overlaps in each campaign's offer coverage."""
    return find_gaps_and_overlaps(read_table(spark, data_dir, "offers"))
