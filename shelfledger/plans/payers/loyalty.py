"""Payer loyalty: cohort retention and recency, frequency and monetary (RFM) scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null, integer_divide
from shelfledger.functions.dates import date_literal, month_ordinal, month_start
from shelfledger.functions.numbers import MONEY_TOTAL
from shelfledger.operators.ordered import group_sum, running_sum, scan_in_slices
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.tender_lines import (
    PAYER_COLUMN,
    get_latest_versions,
    get_purchases,
    with_amount,
)
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table


def retention_by_cohort(tenders: DataFrame) -> DataFrame:
    """Compute monthly active payers and retention for each cohort, defined by month of first purchase."""
    cohort_size = F.max("active_payers").over(Window.partitionBy("cohort_month"))
    return (
        get_purchases(tenders)
        # The set holds one entry per calendar month, regardless of how many purchases the payer has.
        .groupBy(PAYER_COLUMN)
        .agg(collect_set(month_start("sale_day")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            (month_ordinal("month") - month_ordinal("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_payers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_payers") / col("cohort_size"))
    )


def score_payers(
    tenders: DataFrame, report_day: date = REPORT_DAY, max_score: int = 5
) -> DataFrame:
    """Compute each payer's days since last purchase, purchase days and spend, and score each from 1 to `max_score`.

    Scores are based on the fraction of payers who rank strictly lower, so ties get the same score. Lines are
    deduplicated to their latest version.
    """
    latest_lines = get_latest_versions(
        tenders, [PAYER_COLUMN, "order_type", "sale_date", "tender_detail_amount"]
    )
    payers = checkpoint(
        with_amount(get_purchases(latest_lines))
        .filter(all_not_null("amount") & (col("sale_day") <= date_literal(report_day)))
        .groupBy(PAYER_COLUMN)
        .agg(
            datediff(date_literal(report_day), F.max("sale_day")).alias(
                "days_since_last"
            ),
            count_distinct("sale_day").alias("visit_days"),
            F.sum("amount").alias("spend"),
        )
    )
    metrics = {
        "recency_score": -col("days_since_last"),
        "frequency_score": col("visit_days"),
        "spend_score": col("spend"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in _compute_score_thresholds(
        payers, metrics, max_score
    ).collect():
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, score))
    return payers.withColumns(scores).withColumn("spend", col("spend").cast("double"))


def _compute_score_thresholds(
    payers: DataFrame, metrics: dict[str, Column], max_score: int
) -> DataFrame:
    """Return the minimum metric value for each score, with at most `max_score` rows per metric.

    Only distinct values are ranked, which avoids sorting or joining the payer rows.
    """
    metric_structs = (
        struct(lit(name).alias("measure"), expr.cast(MONEY_TOTAL).alias("merit"))
        for name, expr in metrics.items()
    )
    counts = (
        payers.select(inline(array(*metric_structs)))
        .groupBy("measure", "merit")
        .count()
    )
    ranked = scan_in_slices(
        counts,
        ["measure"],
        ["merit"],
        no_better=running_sum("count"),
        payers=group_sum("count"),
    )
    score = 1 + integer_divide(
        (col("no_better") - col("count")) * max_score, col("payers")
    )
    return ranked.groupBy("measure", score).agg(F.min("merit"))


def payer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payer retention by first-purchase cohort."""
    return retention_by_cohort(read_table(spark, data_dir, "tenders"))


def payer_value_scores(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Score each payer from 1 to 5 on recency, frequency and spend."""
    return score_payers(read_table(spark, data_dir, "tenders"), report_day)
