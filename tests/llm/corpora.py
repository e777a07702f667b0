"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate `num_words` space-separated random words from `alphabet`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"z{tag}z{position}"
    return " ".join(words)


LONG_TEXT = random_text(1, 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12 34 !!"),
    (5, "One"),
    (6, "Ünïcödé 商品 😀 é x\x00y"),
    (7, LONG_TEXT),
    (8, "x" * 100_000),
    (9, random_text(2, 40)),
    (9, random_text(2, 40)),
    (9, random_text(3, 40)),
    (None, random_text(4, 40)),
    (None, None),
    (-(2**63), random_text(5, 40)),
    (2**63 - 1, random_text(5, 40)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with `num_partitions` partitions."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each space-separated name, with the name as its value."""
    return df.withColumns({name: lit(name) for name in column_names.split()})


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def has_python_step(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
