"""Read text files line by line or as whole files.

Spark skips files and directories whose names start with `_` or `.`. These readers never drop such files silently.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    trim,
    unix_micros,
    url_decode,
    when,
)

from shelfledger.session import batched_listing, session_settings
from shelfledger.sources.folders import Folder

WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}

_ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_ROW_IDS_PER_PARTITION = 2**33


class HiddenFileError(ValueError):
    """Raised when Spark would skip a non-empty input file because it is hidden."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or all files under a directory, as one row (value) per line.

    Large files are split across tasks. Hidden files are included by exposing them to the executors under aliases in a
    Hadoop ViewFs mount table.
    """
    mount_table = f"hidden{uuid.uuid4().hex}"
    hidden_files = {
        f"{index}{_suffix(uri)}": uri
        for index, uri in enumerate(Folder(spark, path).hidden_files())
    }
    mount_links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
        for alias, uri in hidden_files.items()
    }
    with batched_listing(spark, path):
        paths = [path, *(f"viewfs://{mount_table}/{alias}" for alias in hidden_files)]
        return spark.read.options(**mount_links).text(paths, recursiveFileLookup=True)


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Fail if the path contains non-empty hidden files. They may be partial uploads, so reading them is unsafe."""
    for uri in Folder(spark, path).hidden_files():
        raise HiddenFileError(
            f"{uri} would be skipped for a name that starts with _ or .; rename or move it"
        )


def find_first_line(
    spark: SparkSession, path: str, condition: Callable[[Column], Column]
) -> Row | None:
    """Return (file, line) for a file whose first non-blank line matches `condition`, or None if no file matches.

    Each file gets its own task, which stops reading at that line. At most one match is returned to the driver.
    """
    observation = Observation()
    with batched_listing(spark, path), session_settings(
        spark, _ONE_TASK_PER_FILE_SETTINGS
    ):
        lines = spark.read.text(path, recursiveFileLookup=True).filter(
            trim("value") != ""
        )
        is_first = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
        matching_line = when(
            col("is_first") & condition(col("line")), struct("file", "line")
        )
        flagged_lines = lines.select(
            "_metadata.file_path", trim("value"), is_first
        ).toDF("file", "line", "is_first")
        # When followed by count(), the limit runs in every partition and stops each scan after its first row.
        has_lines = (
            flagged_lines.observe(observation, F.min(matching_line).alias("finding"))
            .limit(1)
            .count()
        )
    return observation.get["finding"] if has_lines else None


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as one row (file_key, landed_at, body). Fails on non-empty hidden files."""
    require_no_hidden_files(spark, folder)
    with batched_listing(spark, folder):
        non_empty_files = as_landing_files(
            spark.read.text(folder, **WHOLE_FILE_OPTIONS), folder
        )
    # The scan returns no rows for empty files, so add them from the directory listing.
    empty_files = spark.createDataFrame(
        list(Folder(spark, folder).empty_files()), "uri string, changed bigint"
    )
    return non_empty_files.union(
        _select_landing_columns(
            empty_files, folder, "uri", col("changed") * 1000, lit("")
        )
    )


def as_landing_files(wholetext_df: DataFrame, folder: str) -> DataFrame:
    """Map a whole-file scan to the landing schema: relative path as file_key, UTC modification time as landed_at."""
    mtime_micros = unix_micros("_metadata.file_modification_time")
    return _select_landing_columns(
        wholetext_df, folder, "_metadata.file_path", mtime_micros, col("value")
    )


def _select_landing_columns(
    files: DataFrame, folder: str, uri: str, mtime_micros: Column, body: Column
) -> DataFrame:
    depth = Folder(files.sparkSession, folder).depth
    relative_path = regexp_replace(
        uri, rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_key"),
        (epoch + mtime_micros * expr("INTERVAL 1 MICROSECOND")).alias("landed_at"),
        body.alias("body"),
    )


def _suffix(uri: str) -> str:
    """Return the file extension, which Hadoop uses to detect the compression codec."""
    extension = uri.rpartition(".")[2]
    return f".{extension}" if extension.isalnum() else ""
