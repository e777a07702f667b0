"""Line counts for text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfledger.session import session_settings
from shelfledger.sources.console import present
from shelfledger.sources.object_store import ObjectStoreConfig, configure_object_store
from shelfledger.sources.text_files import read_lines

# Spark's default open cost of 4 MB per file would create a task for every few small uploads.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def report_line_count(
    spark: SparkSession, path: str, *, store: ObjectStoreConfig | None = None
) -> DataFrame:
    """Print and return the number of lines in a file, or in all files under a directory.

    Lines end at LF, CRLF, CR or end of file, and blank lines are counted. The result can be queried in SQL as
    `text_line_count`.
    """
    configure_object_store(spark, store)
    with session_settings(spark, _SMALL_FILE_SETTINGS):
        return present(
            read_lines(spark, path).agg(count("*").alias("line_count")),
            "text_line_count",
        )
