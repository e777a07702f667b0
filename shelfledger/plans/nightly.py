"""Nightly pipeline that runs all four file-based jobs on one export folder, usually in an object store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfledger.functions.numbers import MONEY_TOTAL
from shelfledger.plans.intake.line_count import report_line_count
from shelfledger.plans.payments.daily_totals import report_tender_totals
from shelfledger.plans.stock.deliveries import (
    export_weekly_balance,
    read_weekly_balance,
)
from shelfledger.plans.students.cohorts import report_birth_cohorts
from shelfledger.sources.csv_files import SOURCE_FORMAT, CsvFormat, write_csv
from shelfledger.sources.folders import require_unused_path
from shelfledger.sources.object_store import ObjectStoreConfig, configure_object_store
from shelfledger.sources.scratch import checkpoint


def run_nightly(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str,
    *,
    store: ObjectStoreConfig | None = None,
    csv_format: CsvFormat = SOURCE_FORMAT,
) -> DataFrame:
    """Run the jobs on the goods, stock_moves, tenders, students and landing subfolders of `exports_dir`.

    Each result is written as CSV to its own subfolder of `output_dir`, which must be unused. Returns control totals
    with one row per job: its row count (`result_rows`) and the sum of its main metric (`total`).
    """
    configure_object_store(spark, store)
    require_unused_path(spark, output_dir)
    balance_path = f"{output_dir}/weekly_balance"
    export_weekly_balance(
        spark,
        f"{exports_dir}/goods",
        f"{exports_dir}/stock_moves",
        balance_path,
        csv_format=csv_format,
    )
    control_totals = [
        _build_control_totals_row(
            "weekly_balance", read_weekly_balance(spark, balance_path), "sumstock"
        )
    ]
    for job_name, result_df in {
        "tender_totals": report_tender_totals(
            spark, f"{exports_dir}/tenders", csv_format=csv_format
        ),
        "birth_cohorts": report_birth_cohorts(
            spark, f"{exports_dir}/students", csv_format=csv_format
        ),
        "line_count": report_line_count(spark, f"{exports_dir}/landing"),
    }.items():
        write_csv(result_df, f"{output_dir}/{job_name}")
        control_totals.append(
            _build_control_totals_row(job_name, result_df, figure=result_df.columns[-1])
        )
    return checkpoint(reduce(DataFrame.unionByName, control_totals))


def _build_control_totals_row(
    job_name: str, result_df: DataFrame, figure: str
) -> DataFrame:
    total = F.sum(col(figure).cast(MONEY_TOTAL)).cast("double")
    return result_df.agg(
        lit(job_name).alias("job"),
        count("*").alias("result_rows"),
        total.alias("total"),
    )
