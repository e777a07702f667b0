"""A stored weekly balance table, updated incrementally as booking months arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.dates import week_start
from shelfledger.operators.increments import add_to_balances
from shelfledger.plans.movements import PRODUCT_KEYS, get_valid_movements
from shelfledger.sources.stored_table import LOAD_NO, StoredTable, TableLayout

_BALANCES = TableLayout(
    "area string, kuanid string, color string, week_start date, net_change bigint, balance bigint",
    keys=["area", *PRODUCT_KEYS, "week_start"],
    cluster="kuanid",
)


def load_movements(moves: DataFrame, path: str, load: str) -> None:
    """Merge a batch of movements into the table at `path`. Idempotent per load name.

    Late-arriving movements restate their own week and all later weeks for that region and product. Earlier loads are
    never reprocessed.
    """
    changes = (
        get_valid_movements(moves)
        .groupBy("area", *PRODUCT_KEYS, week_start("day").alias("week_start"))
        .agg(F.sum("quantity").alias("net_change"))
    )
    add_to_balances(
        StoredTable(moves.sparkSession, path, _BALANCES),
        load,
        changes,
        "net_change",
        "balance",
    )


def read_balances(spark: SparkSession, path: str) -> DataFrame:
    """Read the current balances. `last_load` is the number of the latest load contributing to that week's balance."""
    return (
        StoredTable(spark, path, _BALANCES)
        .read(with_load_no=True)
        .withColumnRenamed(LOAD_NO, "last_load")
    )
