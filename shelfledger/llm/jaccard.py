"""Exact Jaccard similarity join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose holds all pairwise intersection sizes. The join
computes only the parts of that product that can't be pruned using bounds derived from the set sizes:

1. Identical rows are deduplicated, so any number of exact duplicates costs a single row.
2. The threshold limits how many of a row's shingles can be missing from a match. Rows with more corpus-unique shingles
   than that limit are filtered out; in most corpora this removes most rows.
3. The remaining rows are split into blocks of bounded size, ordered so that similar rows tend to share a block.
4. Only the tiles of the product whose blocks share a rare shingle are computed; see `tiles`.

Shingles are compared by 64-bit hash, and sets by 128-bit hash. A set is identified by `node`, its smallest row key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.columns import null_to_zero
from shelfledger.llm import tiles
from shelfledger.llm.arrays import (
    flatten_values,
    from_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from shelfledger.llm.lookups import row_key, materialize_lookup, join_by_row_key
from shelfledger.llm.tasks import (
    Columns,
    map_blocks,
    map_slices,
    plain_text,
    with_computed_columns,
)
from shelfledger.llm.tiles import JaccardJoinConfig
from shelfledger.llm.words import bottom_k_shingles
from shelfledger.operators.graphs import connected_components
from shelfledger.operators.joins import lookup_join
from shelfledger.session import get_shuffle_partitions
from shelfledger.sources.scratch import materialize

_ENTRIES_PER_COLUMN_BLOCK = 2**21
_TEXT_PER_TRANSPOSITION = 2**22
_ALWAYS_SHARED_SENTINEL = 0
_NUM_ANCHORS = 8


class _ShingleMatrix(NamedTuple):
    """Per-document shingle set summaries, the distinct sets, and the candidate sets assigned to blocks."""

    summaries: DataFrame
    sets: DataFrame
    blocks: DataFrame


def group_similar_documents(
    docs: DataFrame, config: JaccardJoinConfig | None = None
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (the smallest doc_id in its connected component).

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle uses all its words
    as a single shingle; a null text or one without words has no shingles and matches nothing. The similarity
    threshold is inclusive. Every row is treated as a document, including duplicate rows and rows with a duplicate or
    null doc_id; null ids sort last. Other columns are ignored.
    """
    return _find_components(docs, config or JaccardJoinConfig()).select(
        "row.doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "row")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig | None = None
) -> DataFrame:
    """Keep the first document in each `group_similar_documents` component, with all its columns.

    Texts without words are always kept. Among rows with the same doc_id and text, an arbitrary one is kept.
    """
    duplicates = materialize_lookup(
        _find_components(docs, config or JaccardJoinConfig())
        .filter(col("component").isNotNull())
        .groupBy("row")
        .agg(count_if(col("row") == col("component")).alias("firsts"))
        .filter(col("firsts") != 1)
    )
    flagged_docs, duplicate_col = join_by_row_key(docs, duplicates)
    deduplicated = flagged_docs.filter(col(duplicate_col).isNull())
    if not duplicates.filter(col("firsts") > 1).isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(col(duplicate_col)["firsts"] > 1).dropDuplicates(
                [duplicate_col]
            )
        )
    return deduplicated.drop(duplicate_col)


def count_links(docs: DataFrame, config: JaccardJoinConfig | None = None) -> DataFrame:
    """Return each document's doc_id and n_links, its number of matches as defined in `group_similar_documents`.

    Unlike grouping, counting needs every tile, so its cost is quadratic in the size of a near-duplicate cluster.
    """
    config = config or JaccardJoinConfig()
    summaries, sets, blocks = _build_shingle_matrix(docs, config)
    probe_rows = materialize(tiles.with_probes(blocks, config))
    matches = tiles.multiply_tiles(
        blocks,
        tiles.visits(
            probe_rows, tiles.all_block_pairs(probe_rows, col("block")), config
        ),
        config,
    )
    link_counts = (
        sets.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "digest",
            when(col("size") > 0, col("copies") - 1 + null_to_zero("links")).alias(
                "n_links"
            ),
        )
        .filter(col("n_links") > 0)
    )
    doc_link_counts = lookup_join(
        summaries, materialize(link_counts), ["digest"], "left"
    )
    return doc_link_counts.select(
        "row.doc_id", null_to_zero("n_links").alias("n_links")
    )


def _find_components(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each document's row key, set size and connected component (null if it has no matches).

    The first pass multiplies each block only with itself and its adjacent blocks, which is enough to connect a large
    near-duplicate cluster. The remaining tiles are computed only where they could still merge two components, so the
    cost of such a cluster is linear in its size rather than quadratic.
    """
    summaries, sets, blocks = _build_shingle_matrix(docs, config)
    probe_rows = materialize(tiles.with_probes(blocks, config))
    adjacent_matches = tiles.multiply_tiles(
        blocks,
        tiles.visits(probe_rows, tiles.adjacent_block_pairs(probe_rows), config),
        config,
    )
    components = connected_components(adjacent_matches.select("node", "neighbour"))
    unresolved_rows = materialize(_find_unresolved_rows(probe_rows, components))
    if not unresolved_rows.isEmpty():
        cross_edges = materialize(_find_cross_component_edges(unresolved_rows, config))
        if not cross_edges.isEmpty():
            components = connected_components(cross_edges.union(components))
    matched_sets = (
        sets.join(components, "node", "left")
        .withColumn(
            "component", coalesce("component", when(col("copies") > 1, col("node")))
        )
        .filter((col("size") > 0) & col("component").isNotNull())
    )
    return lookup_join(
        summaries,
        materialize(matched_sets.select("digest", "component")),
        ["digest"],
        "left",
    )


def _find_unresolved_rows(probe_rows: DataFrame, components: DataFrame) -> DataFrame:
    """Return rows, with their component, that share a probe with another component and with blocks not yet compared."""
    rows = probe_rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    probes = rows.select(
        "node", "component", "block", explode("probes").alias("shingle")
    )
    cross_component_shingles = (
        probes.groupBy("shingle", "block")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"))
        .groupBy("shingle")
        .agg(
            ((F.min("first") != F.max("last")) & (count("*") > 2)).alias("is_contested")
        )
        .filter("is_contested")
    )
    unresolved_probes = lookup_join(
        probes.select("node", "shingle"),
        materialize(cross_component_shingles),
        ["shingle"],
    )
    return rows.join(unresolved_probes.select("node").distinct(), "node", "left_semi")


def _find_cross_component_edges(
    unresolved_rows: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the (node, neighbour) edges between different components.

    Rows are reassigned to blocks, largest component first. Large components then fill single-component blocks that
    don't need to be compared with each other, and the remaining rows to compare with them are packed into few blocks.
    """
    nodes = unresolved_rows.select("node", "component", "block", "size")
    nodes_with_counts = lookup_join(
        nodes, materialize(nodes.groupBy("component").count()), ["component"]
    )
    sort_keys = [-col("count"), when(col("count") == 1, col("block")), "component"]
    block_assignments = tiles.assign_blocks(nodes_with_counts, sort_keys, config)
    block_window = Window.partitionBy("block")
    is_single_component = F.min("component").over(block_window) == F.max(
        "component"
    ).over(block_window)
    rows = materialize(
        unresolved_rows.drop("block")
        .join(
            block_assignments.select(
                "node", "block", is_single_component.alias("is_pure")
            ),
            "node",
        )
        .withColumn("node", col("component"))
    )
    group_key = struct(
        when(col("is_pure"), col("component")), when(~col("is_pure"), col("block"))
    )
    matches = tiles.multiply_tiles(
        rows.filter("NOT is_pure"),
        tiles.visits(rows, tiles.all_block_pairs(rows, group_key), config),
        config,
    )
    return matches.filter(col("node") != col("neighbour")).select("node", "neighbour")


def _build_shingle_matrix(docs: DataFrame, config: JaccardJoinConfig) -> _ShingleMatrix:
    texts = docs.select(row_key().alias("row"), plain_text())
    summaries = materialize(_summarize_shingle_sets(texts, config))
    sets = materialize(
        summaries.groupBy("digest", "size", "must_share", "anchors").agg(
            F.min("row").alias("node"), count("*").alias("copies")
        )
    )
    block_assignments = materialize_lookup(
        _assign_blocks_by_anchor(
            materialize(_filter_candidate_sets(sets, texts, config)), config
        )
    )
    blocks = materialize(
        texts.join(block_assignments, col("row") == col("node")).select(
            tiles.ROW_COLUMNS
        )
    )
    if blocks.count() > block_assignments.count():
        # Input rows with the same doc_id and text share a join key, so the join produced duplicates.
        blocks = materialize(blocks.distinct())
    return _ShingleMatrix(summaries.select("row", "digest", "size"), sets, blocks)


def _summarize_shingle_sets(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each set's digest, size, bottom-k shingles and the minimum overlap in screened shingles for a match."""

    def summarize_batch(text_batch: pa.Array) -> Columns:
        incidence = config.incidence(text_batch)
        digests = [
            xxhash.xxh3_128_digest(row)
            for row in np.split(incidence.shingles, incidence.offsets[1:-1])
        ]
        min_overlap = row_sums(
            _is_screened(incidence.shingles, config), incidence.offsets
        ) - config.spare(incidence.sizes)
        return (
            digests,
            incidence.sizes,
            min_overlap,
            bottom_k_shingles(incidence.shingles, incidence.offsets, _NUM_ANCHORS),
        )

    schema = "digest binary, size long, must_share long, anchors array<long>"
    return with_computed_columns(texts, col("text"), summarize_batch, schema).drop(
        "text"
    )


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Keep sets that share enough screened shingles with other documents, counted by transposing those matrix columns.

    Entries are shuffled as a short fingerprint and the doc_id. Collisions in either can only increase the counts, so
    they may cause false positives but never false negatives.
    """
    num_entries = sets.agg(null_to_zero(F.sum(col("size") * col("copies")))).first()[0]
    num_screened = num_entries * min(100, 2 * (100 - config.percent)) // 100
    num_column_blocks = max(
        get_shuffle_partitions(sets.sparkSession),
        num_screened // _ENTRIES_PER_COLUMN_BLOCK,
    )

    def transpose_batch(id_batch: pa.Array, text_batch: pa.Array) -> Columns:
        incidence = config.incidence(text_batch)
        screened_indices = np.flatnonzero(_is_screened(incidence.shingles, config))
        screened_indices = screened_indices[
            np.argsort(incidence.shingles[screened_indices])
        ]
        shingles = incidence.shingles[screened_indices]
        doc_ids = id_batch.to_numpy()[
            offsets_to_row_indices(incidence.offsets)[screened_indices]
        ]
        # Two entries prove that a shingle is shared. Mark any others as shared and salt them to avoid partition skew.
        needs_salt = np.zeros(len(shingles), bool)
        needs_salt[2:] = shingles[2:] == shingles[:-2]
        block_ids = (
            (shingles >> 32).view(np.int64) + needs_salt * screened_indices
        ) % num_column_blocks
        fingerprints = np.where(
            needs_salt, _ALWAYS_SHARED_SENTINEL, shingles.astype(np.int32)
        )
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(num_column_blocks)), kind="stable"
        )
        unique_block_ids, counts = np.unique(block_ids, return_counts=True)
        return unique_block_ids, *(
            from_values(values[order], lengths_to_offsets(counts))
            for values in (fingerprints, doc_ids)
        )

    def find_shared_entries(block: pa.Table) -> Columns:
        (fingerprints, _), (doc_ids, _) = flatten_values(
            block["fingerprints"]
        ), flatten_values(block["owners"])
        column_indices = pc.dictionary_encode(fingerprints).indices.to_numpy()
        return [
            doc_ids[
                (np.bincount(column_indices)[column_indices] > 1)
                | (fingerprints == _ALWAYS_SHARED_SENTINEL)
            ]
        ]

    schema = "column_block int, fingerprints array<int>, owners array<long>"
    keyed_texts = texts.select(_numeric_doc_id("row").alias("owner"), "text")
    transposed = map_slices(
        keyed_texts, transpose_batch, schema, _TEXT_PER_TRANSPOSITION
    )
    shared_counts = (
        map_blocks(transposed, ["column_block"], find_shared_entries, "owner long")
        .groupBy("owner")
        .count()
    )
    return (
        sets.filter(col("size") > 0)
        .join(shared_counts, _numeric_doc_id("node") == col("owner"), "left")
        .filter(null_to_zero("count") >= col("must_share"))
        .select("node", "copies", "size", "anchors")
    )


def _is_screened(shingles: np.ndarray, config: JaccardJoinConfig) -> np.ndarray:
    """Return a mask of the shingles sampled for the uniqueness check, at twice the fraction a match may be missing."""
    return shingles <= min(2**64 - 1, 2**64 * 2 * (100 - config.percent) // 100)


def _numeric_doc_id(key_col: str) -> Column:
    doc_id = col(key_col)["doc_id"]
    return coalesce(doc_id.try_cast("long"), xxhash64(doc_id))


def _assign_blocks_by_anchor(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return node, copies and block. Near-duplicates share most anchors, so sets sort by their most frequent ones."""
    anchors = sets.withColumn("anchor", explode("anchors"))
    anchor_counts = materialize(
        anchors.groupBy("anchor").count().filter(col("count") > 1)
    )
    sets_with_sort_key = (
        lookup_join(anchors, anchor_counts, ["anchor"], "left")
        .groupBy("node", "copies", "size")
        .agg(
            sort_array(
                collect_list(struct((-null_to_zero("count")).alias("rarity"), "anchor"))
            ).alias("place")
        )
    )
    return tiles.assign_blocks(sets_with_sort_key, ["place"], config).select(
        "node", "copies", "block"
    )
