"""Queries that run each operator with production settings on a data directory, giving reports comparable across runs.

Long outputs, such as token ids and spans, are reduced to digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfledger.functions.columns import integer_divide
from shelfledger.llm.bpe import encode_and_decode
from shelfledger.llm.chat import CHATML, ChatTemplate, format_conversations, unescape
from shelfledger.llm.credentials import RULES, scan_secrets
from shelfledger.llm.decontamination import find_leaks
from shelfledger.llm.jaccard import JaccardJoinConfig, group_similar_documents
from shelfledger.llm.language import identify_language, train_language_model
from shelfledger.llm.library_tokens import tokenize_documents
from shelfledger.llm.neighbours import nearest_neighbours
from shelfledger.llm.sharding import shard_documents
from shelfledger.llm.token_files import read_token_files, write_token_files
from shelfledger.llm.toxicity import score_toxicity, train_toxicity_model
from shelfledger.llm.vocabulary import read_vocabulary
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.tables import read_table

SHARDS = 16
END_OF_DOCUMENT = 2


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return digests of the turns parsed from each formatted conversation and of the text included in the loss."""
    loss_texts = transform(
        F.filter("segments", lambda segment: segment["loss"]),
        lambda segment: segment["text"],
    )
    parsed_conversations = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(col("text")),
            "learned": unescape(array_join(loss_texts, "")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shards balanced by byte size, with a checksum of the sharded text."""
    return shard_documents(_read_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out the labels of a fifth of the ids."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        _format_structs(col("offending"), "start", "end").alias("offending_sentences"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and an 85% Jaccard threshold."""
    return group_similar_documents(
        _read_texts(spark, data_dir), JaccardJoinConfig(shingle_words=4, percent=85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    return identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    ).withColumnRenamed("distance", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_and_decode(_read_texts(spark, data_dir), read_vocabulary()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets: counts and a digest of strong-rule matches, and a list of all spans."""
    strong_kinds = [rule.kind for rule in RULES if not rule.weak]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(
            _format_structs(filter_by_kind(*strong_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        tokenize_documents(
            _read_texts(spark, data_dir), read_vocabulary(), END_OF_DOCUMENT
        ),
        path,
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        integer_divide(octet_length("ids"), 4).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    return find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        _format_structs(col("leaks"), "item_id", "first_word").alias("items"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between elements."""
    return array_join(
        transform(
            structs, lambda element: concat_ws(":", *(element[name] for name in fields))
        ),
        ",",
    )
