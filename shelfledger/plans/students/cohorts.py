"""Student counts by birth decade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, grouping_id

from shelfledger.functions.buckets import range_label
from shelfledger.functions.numbers import parse_integer
from shelfledger.sources import layouts
from shelfledger.sources.console import present
from shelfledger.sources.csv_files import SOURCE_FORMAT, CsvFormat, read_export
from shelfledger.sources.object_store import ObjectStoreConfig, configure_object_store
from shelfledger.sources.tables import read_table

# Birth year ranges and their cohort labels ("post-80s" etc.). OTHER_COHORT also covers earlier and unparseable years.
COHORTS = (
    (1980, 1989, "80后"),
    (1990, 1999, "90后"),
    (2000, 2009, "00后"),
    (2010, 2019, "10后"),
)
OTHER_COHORT = "20后"


def with_cohort(students: DataFrame) -> DataFrame:
    """Add each row's cohort label as the `split` column."""
    with_birth_year = students.withColumn("split", parse_integer("birth"))
    return with_birth_year.withColumn(
        "split", range_label("split", COHORTS, OTHER_COHORT)
    )


def cohort_counts(students: DataFrame) -> DataFrame:
    """Count the rows with a non-null id in each cohort, including duplicates."""
    return with_cohort(students).groupBy("split").agg(count("id").alias("cnt"))


def cohort_cube(students: DataFrame) -> DataFrame:
    """Count non-null and distinct ids by cohort, department and sex, with all subtotals.

    `rolled_up` is the grouping id bitmask (cohort 4, department 2, sex 1). It distinguishes subtotals from null values.
    """
    dimensions = ["split", "department", "sex"]
    return (
        with_cohort(students)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("id").alias("cnt"),
            count_distinct("id").alias("distinct_ids"),
        )
        .select("rolled_up", *dimensions, "cnt", "distinct_ids")
    )


def report_birth_cohorts(
    spark: SparkSession,
    path: str,
    *,
    store: ObjectStoreConfig | None = None,
    csv_format: CsvFormat = SOURCE_FORMAT
) -> DataFrame:
    """Read a roster export and print the student counts by cohort.

    Registers the input as the temp view `student_roster` and the result as `birth_cohort_counts`.
    """
    configure_object_store(spark, store)
    students = read_export(spark, path, layouts.STUDENT_COLUMNS, csv_format)
    students.createOrReplaceTempView("student_roster")
    return present(cohort_counts(students), "birth_cohort_counts")


def student_cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by birth decade, department and sex, with all subtotals."""
    return cohort_cube(read_table(spark, data_dir, "students"))
