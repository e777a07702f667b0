"""Read and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfledger.session import session_settings
from shelfledger.sources.folders import Folder
from shelfledger.sources.layouts import (
    CSV_EXPORTS,
    LANDING_FILES_SCHEMA,
    build_string_schema,
)

_KNOWN_SCHEMAS = {
    name: build_string_schema(columns) for name, columns in CSV_EXPORTS.items()
} | {"landing_files": LANDING_FILES_SCHEMA}
# Concurrent writers let a task keep one file open per output partition, avoiding a sort on the partition columns.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, skipping schema inference if its schema is known."""
    reader = (
        spark.read.schema(_KNOWN_SCHEMAS[name])
        if name in _KNOWN_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all Parquet tables in the directory, keyed by table name."""
    names = (
        entry.removesuffix(".parquet")
        for entry in Folder(spark, data_dir).names()
        if entry.endswith(".parquet")
    )
    return {name: read_table(spark, data_dir, name) for name in names}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame as Parquet and read it back. Fails if the path already exists."""
    with session_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)
