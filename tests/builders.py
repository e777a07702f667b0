"""Helpers for building small test DataFrames and files."""

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.sources.layouts import build_string_schema


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pad_rows(layout: Sequence[str], columns: str, rows: Iterable[tuple]) -> list[tuple]:
    """Expand rows of the space-separated `columns` to a full source layout, filling other columns with nulls."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return [tuple(record.get(name) for name in layout) for record in records]


def source(
    spark: SparkSession, layout: Sequence[str], columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a source DataFrame from the output of `pad_rows`."""
    return make_df(spark, build_string_schema(layout), pad_rows(layout, columns, rows))


def write_csv_export(
    path: Path, layout: Sequence[str], columns: str, rows: Iterable[tuple]
) -> str:
    """Write the output of `pad_rows` to a CSV file with a placeholder header and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                [f"c{index}" for index in range(len(layout))],
                *pad_rows(layout, columns, rows),
            ]
        )
    return str(path)


def list_data_files(directory: Path) -> list[Path]:
    """List files recursively in path order, excluding marker and checksum files."""
    return sorted(path for path in directory.rglob("[!._]*") if path.is_file())


def read_csv_rows(path: Path) -> list[list[str]]:
    """Read an exported CSV file without Spark, as a downstream consumer would."""
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Map each `text` value to the expression's result, evaluated through codegen as on a real table."""
    df = make_df(spark, "text string", ((text,) for text in texts)).repartition(2)
    return dict(
        zip(
            *df.select("text", expression.alias("value")).toArrow().to_pydict().values()
        )
    )
