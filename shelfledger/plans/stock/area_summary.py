"""Regional stock summary, implemented as a chain of SQL statements."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.numbers import parse_integer
from shelfledger.operators.sql_chain import SqlChain, Step
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table

# Pre-aggregate both sides to limit join skew and fan-out: a best-seller contributes one row per store, and duplicate
# product keys become a multiplier. Product codes are joined once per region instead of once per store.
AREA_SUMMARY_STEPS = (
    Step("listings", "SELECT typeid AS kuanid, color, typecolorid FROM goods"),
    Step(
        "matched_stock",
        """
        SELECT area, stockid, kuanid, color, movements * listed AS movements, quantity * listed AS quantity
        FROM (
            SELECT area, stockid, kuanid, color, count(*) AS movements, sum(quantity) AS quantity
            FROM stock_moves
            GROUP BY ALL
        )
        JOIN (SELECT kuanid, color, count(*) AS listed FROM listings GROUP BY ALL) USING (kuanid, color)
        """,
        keep=True,
    ),
    Step(
        "area_totals",
        """
        SELECT area, sum(movements) AS movements, count(DISTINCT stockid) AS stores, sum(quantity) AS net_quantity
        FROM matched_stock
        GROUP BY area
        """,
    ),
    Step(
        "area_products",
        """
        SELECT area, count(DISTINCT typecolorid) AS products
        FROM (SELECT DISTINCT area, kuanid, color FROM matched_stock) JOIN listings USING (kuanid, color)
        GROUP BY area
        """,
    ),
    Step(
        "area_summary",
        """
        SELECT t.area, movements, stores, products, net_quantity,
               movements / (SELECT sum(movements) FROM matched_stock) AS movement_share
        FROM area_totals t JOIN area_products p ON t.area <=> p.area
        """,
    ),
)


def summarise_areas(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Aggregate matched movements by region: movement, store and product counts, net quantity and movement share."""
    sources = {
        "goods": goods,
        "stock_moves": moves.withColumn("quantity", parse_integer("numbian")),
    }
    with SqlChain(moves.sparkSession, sources) as chain:
        return checkpoint(chain.run(AREA_SUMMARY_STEPS))


def area_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each region that has stock movements matching the product table."""
    return summarise_areas(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
