"""Identity resolution for student ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from shelfledger.functions.text import ascii_lower, empty_as_null
from shelfledger.operators.graphs import group_linked_members
from shelfledger.sources.tables import read_table

_MATCH_COLUMNS = ["name", "birth", "address"]


def resolve_people(students: DataFrame) -> DataFrame:
    """Map each id to the person's canonical (lowest) id and id count.

    Ids are linked when their rows match on name, birth and address, ignoring surrounding spaces and ASCII case. An id
    can have several sets of attributes, so links are followed transitively.
    """
    normalized = students.select(
        "id",
        *(ascii_lower(empty_as_null(trim(name))).alias(name) for name in _MATCH_COLUMNS)
    )
    return group_linked_members(normalized, "id", _MATCH_COLUMNS).toDF(
        "id", "person_id", "id_count"
    )


def student_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student ids that belong to the same person."""
    return resolve_people(read_table(spark, data_dir, "students"))
