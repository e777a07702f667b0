"""Streaming jobs that maintain stock metrics from stock movements and raw uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfledger.functions.text import with_empty_as_null
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.increments import add_to_balances
from shelfledger.plans.intake.uploads import (
    body_digest,
    has_movement_header,
    is_csv,
    extract_movements,
    with_header,
)
from shelfledger.plans.movements import PRODUCT_KEYS, STORE_PRODUCT_KEYS
from shelfledger.plans.stock.weekly_balance import (
    BALANCE_SCHEMA,
    SERIES_KEYS,
    weekly_changes,
)
from shelfledger.sources.scratch import temporary_table
from shelfledger.sources.stored_table import StoredTable, TableLayout
from shelfledger.streaming.job import StreamJob


class WeeklyBalancesJob(StreamJob):
    """Maintains the weekly stock change and running balance per region and product, using a static product catalogue.

    A late-arriving movement updates its own week and all subsequent weeks in its series.
    """

    _BALANCES = TableLayout(
        BALANCE_SCHEMA, keys=[*SERIES_KEYS, "weekofyear"], cluster="typecolorid"
    )

    def __init__(self, spark: SparkSession, folder: str, goods: DataFrame):
        super().__init__(spark, folder)
        self._goods = with_empty_as_null(
            goods.select("typecolorid", "typeid", "smalllei", "color")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_empty_as_null(
            stream_df.select("area", *PRODUCT_KEYS, "selldate", "numbian")
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        balances = self.table("balances", self._BALANCES)
        add_to_balances(
            balances,
            load_id,
            weekly_changes(self._goods, batch_df),
            "sumstock",
            "sumsumstock",
        )

    def result(self) -> DataFrame:
        return self.table("balances", self._BALANCES).read()


class StockUploadsJob(StreamJob):
    """Maintains line count and net quantity per store and product from CSV uploads, deduplicated by content hash."""

    _FILES = TableLayout(
        "file_key string, landed_at timestamp_ntz, digest string, header_fields int, outcome string"
    )
    _LEVELS = TableLayout(
        "stockid string, kuanid string, color string, line_count bigint, net_quantity bigint",
        keys=STORE_PRODUCT_KEYS,
        additive=True,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_csv())

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        file_log = self.table("files", self._FILES)
        metadata = with_header(batch_df).select(
            "file_key", "landed_at", body_digest().alias("digest"), "header_fields"
        )
        with temporary_table(metadata) as files:
            file_log.commit(load_id, self._with_outcome(files, file_log))

        accepted_files = file_log.read_load(load_id).filter(col("outcome") == "loaded")
        deltas = (
            extract_movements(batch_df.join(accepted_files, "file_key", "left_semi"))
            .groupBy(*STORE_PRODUCT_KEYS)
            .agg(count("*").alias("line_count"), F.sum("numbian").alias("net_quantity"))
        )
        self.table("levels", self._LEVELS).commit(load_id, deltas)

    def result(self) -> DataFrame:
        return self.table("levels", self._LEVELS).read()

    def skipped_files(self) -> DataFrame:
        """Return the skipped files with their header column count and outcome ('wrong_width' or 'copy')."""
        files = self.table("files", self._FILES).read()
        return files.filter(col("outcome") != "loaded").select(
            "file_key", "header_fields", "outcome"
        )

    @staticmethod
    def _with_outcome(files: DataFrame, file_log: StoredTable) -> DataFrame:
        new_files = (
            top_n_per_group(files, ["digest"], ["landed_at", "file_key"])
            .join(
                file_log.lookup(files.select("digest")).filter(
                    col("outcome") == "loaded"
                ),
                "digest",
                "left_anti",
            )
            .select("file_key", lit("loaded").alias("outcome"))
        )
        outcome = when(
            has_movement_header(), coalesce("outcome", lit("copy"))
        ).otherwise("wrong_width")
        return files.join(new_files, "file_key", "left").withColumn("outcome", outcome)
