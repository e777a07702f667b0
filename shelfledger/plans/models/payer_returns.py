"""Repeat purchase prediction for payers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from shelfledger.functions.dates import date_literal
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.models.fitting import predict_probability, with_features
from shelfledger.plans.tender_lines import PAYER_COLUMN, get_purchases
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table

_RECENT_DAYS = (30, 90, 180)


def predict_returns(
    tenders: DataFrame, cutoff: date = date(2020, 10, 1), horizon_days: int = 90
) -> DataFrame:
    """Return each payer's probability of a repeat purchase within the horizon, along with the actual outcome.

    Only payers with a purchase before `cutoff` are scored. The model is trained on a snapshot taken one horizon
    earlier, so all training labels are known by `cutoff`.
    """
    days_before = col("days_before")
    is_historical = days_before > 0
    feature_aggs = {
        "visit_days": count_if(is_historical),
        "days_since_last": F.min(when(is_historical, days_before)),
        "days_since_first": F.max(days_before),
        **{
            f"visits_in_{days}": count_if(days_before.between(1, days))
            for days in _RECENT_DAYS
        },
    }
    has_repurchased = F.max(days_before.between(1 - horizon_days, 0))
    snapshot_date = date_sub(
        date_literal(cutoff), when(col("for_training"), horizon_days).otherwise(0)
    )
    payers = checkpoint(
        get_purchases(tenders)
        .select(PAYER_COLUMN, "sale_day")
        .distinct()
        .withColumn("for_training", explode(lit([True, False])))
        .withColumn("days_before", datediff(snapshot_date, "sale_day"))
        .groupBy(PAYER_COLUMN, "for_training")
        .agg(
            has_repurchased.alias("came_back"),
            *(expr.alias(name) for name, expr in feature_aggs.items()),
        )
        .filter(col("visit_days") > 0)
    )

    log_features = {f"log_{name}": log1p(name) for name in feature_aggs}
    features_df = with_features(payers.withColumns(log_features), log_features)
    train_df = features_df.filter("for_training")
    test_df = features_df.filter(~col("for_training"))
    predictions = predict_probability(
        train_df, test_df, "came_back", "probability", penalty=0.001
    )
    return predictions.select(PAYER_COLUMN, "visit_days", "came_back", "probability")


def payer_return_prediction(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Predict each payer's probability of a repeat purchase within 90 days."""
    return predict_returns(
        read_table(spark, data_dir, "tenders"), report_day - timedelta(weeks=13)
    )
