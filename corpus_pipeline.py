"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes (spark, docs, sf_dir). All but the last preserve the input columns, including extra columns of any
name. Empty input produces empty output. `run` checkpoints each stage's result to the shared directory as Parquet and
retains it until the next checkpoint is written, so losing an executor only recomputes part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from shelfledger.llm.bpe import encode_and_decode
from shelfledger.llm.credentials import redacted, scan_secrets
from shelfledger.llm.decontamination import find_leaks
from shelfledger.llm.jaccard import drop_near_duplicates
from shelfledger.llm.language import identify_language, train_language_model
from shelfledger.llm.vocabulary import read_vocabulary
from shelfledger.session import build_session
from shelfledger.sources.folders import require_unused_path
from shelfledger.sources.scratch import IterationCheckpointer
from shelfledger.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a known language, using a model trained on the input's `lang` labels.

    Drops rows whose text is null, has no letters, or scores no better than chance for every language. A row's own
    label, null or not, is ignored when filtering. If no row has a label, languages can't be identified, so the filter
    only requires the text to contain a letter.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_language(_wrap_documents(docs), model)
        .filter(col("lang_score") > model.chance_score)
        .select("given.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Identical rows are treated like any other duplicates. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return (
        find_leaks(_wrap_documents(docs), benchmark)
        .filter(size("leaks") == 0)
        .select("given.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret and its associated parts, and update `n_chars`. Rows without secrets are unchanged."""
    redacted_row = col("given").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("masked").cast(docs.schema["n_chars"].dataType)
        )
    return (
        scan_secrets(_wrap_documents(docs))
        .withColumn("masked", redacted(col("text"), col("secrets")))
        .select(
            when(size("secrets") > 0, redacted_row).otherwise(col("given")).alias("row")
        )
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `ids`, `n_tokens` and `round_trip` (whether the IDs decode back to the text). Null text yields no tokens."""
    wrapped_df = _wrap_documents(docs.drop("ids", "n_tokens", "round_trip"))
    return encode_and_decode(wrapped_df, read_vocabulary()).select(
        "given.*",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("given.text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    require_unused_path(spark, options.output)
    run(spark, options.tables).write.parquet(options.output)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the original row in `given` so operators can't overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


if __name__ == "__main__":
    main()
