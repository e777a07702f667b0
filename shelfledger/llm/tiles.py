"""Block multiplication of the document-by-shingle matrix with its transpose.

Rows are (block, node, copies, text). Texts are shuffled instead of shingles because they are smaller. A tile is the
product of two blocks and is computed by one task. A row is included in an off-diagonal tile only if it shares one of
its probes (its rarest shingles) with the other block and passes the size filter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
)

from shelfledger.functions.columns import ColumnOrName, integer_divide
from shelfledger.llm.arrays import (
    distinct,
    flatten_values,
    from_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from shelfledger.llm.incidence import Incidence, find_component_roots
from shelfledger.llm.tasks import Columns, map_block_pairs, map_blocks
from shelfledger.llm.words import shingle_sets
from shelfledger.operators.ordered import running_sum, scan_in_slices

ROW_COLUMNS = ["block", "node", "copies", "text"]

_CANDIDATES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for matching documents with at least `percent` Jaccard similarity over `shingle_words`-word shingles.

    A block has at most `block_rows` rows and fewer than `block_shingles` shingles, excluding its last row.
    """

    shingle_words: int = 5
    percent: int = 80
    block_rows: int = 2048
    block_shingles: int = 2**19

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def incidence(self, texts: pa.Array | pa.ChunkedArray) -> Incidence:
        """Build the document-by-shingle incidence matrix for `texts`."""
        return Incidence(*shingle_sets(texts, self.shingle_words))

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that can be missing from a matching set."""
        return sizes * (100 - self.percent) // 100

    def links(self, left: Incidence, right: Incidence) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the Jaccard threshold, using integer arithmetic."""
        scale = np.int64(100 + self.percent)
        right_sizes = right.sizes
        rows = zip(left.sizes, left.overlaps(right))
        return np.array(
            [
                scale * overlaps >= self.percent * (left_size + right_sizes)
                for left_size, overlaps in rows
            ]
        )


def assign_blocks(
    df: DataFrame, order: Sequence[ColumnOrName], join: JaccardJoinConfig
) -> DataFrame:
    """Add `block` to a narrow DataFrame with `node` and `size` columns, filling blocks in the given order."""
    cost = greatest("size", lit(-(-join.block_shingles // join.block_rows)))
    cumsum_df = scan_in_slices(df, [], [*order, "node"], through=running_sum(cost))
    return cumsum_df.withColumn(
        "block", integer_divide(col("through") - cost, join.block_shingles)
    ).drop("through")


def with_probes(blocks_df: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the rows that may have a match in another block, with `size` and `probes` added.

    Uses prefix filtering, with shingles ranked by the number of blocks that contain them. Under any global order, two
    matching sets share one of their first `spare + 1` shingles. Probes are the prefix shingles that occur in more than
    one block, so matching rows in different blocks always share a probe.
    """

    def get_distinct_shingles(block: pa.Table) -> Columns:
        shingles = distinct(join.incidence(block["text"]).shingles)
        return np.full(len(shingles), block["block"][0].as_py()), shingles

    def select_probes(block: pa.Table, frequencies: pa.Table) -> Iterator[Columns]:
        matrix = join.incidence(block["text"])
        shingles = matrix.shingles.view(np.int64)
        row_idx = offsets_to_row_indices(matrix.offsets)
        ranks = (
            frequencies["blocks"]
            .take(pc.index_in(shingles, frequencies["shingle"]))
            .fill_null(1)
            .to_numpy()
        )
        order = np.argsort(row_idx << 32 | ranks, kind="stable")
        prefix_idx = order[
            concat_ranges(matrix.offsets[:-1], join.spare(matrix.sizes) + 1)
        ]
        probe_idx = prefix_idx[ranks[prefix_idx] > 1]
        counts = np.bincount(row_idx[probe_idx], minlength=len(block))
        columns = [
            *block.columns,
            pa.array(matrix.sizes),
            from_values(shingles[probe_idx], lengths_to_offsets(counts)),
        ]
        yield [column.filter(counts > 0) for column in columns]

    frequencies_df = (
        map_blocks(
            blocks_df.select("block", "text"),
            ["block"],
            get_distinct_shingles,
            "block long, shingle long",
        )
        # Shingles are deduplicated per block, so this counts blocks rather than documents.
        .withColumn("blocks", count("*").over(Window.partitionBy("shingle"))).filter(
            col("blocks") > 1
        )
    )
    schema = f"{blocks_df.schema.toDDL()}, size long, probes array<long>"
    return map_block_pairs(blocks_df, frequencies_df, ["block"], select_probes, schema)


def adjacent_block_pairs(probing: DataFrame) -> DataFrame:
    """Return (shingle, here, there) rows pairing each block with the previous and next block with the same probe."""
    window = Window.partitionBy("shingle").orderBy("here.block")
    return (
        _probes_by_block(probing)
        .withColumn(
            "beside", array(lag("here").over(window), lead("here").over(window))
        )
        .select("shingle", "here", explode(array_compact("beside")).alias("there"))
    )


def all_block_pairs(probing: DataFrame, family: Column) -> DataFrame:
    """Return (shingle, here, there) rows for all block pairs that share a probe and have different `family` values."""
    families_df = (
        _probes_by_block(probing, family.alias("family"))
        .groupBy("shingle", "family")
        .agg(collect_list("here").alias("blocks"))
    )
    return (
        families_df.join(
            families_df.toDF("shingle", "other_family", "other_blocks"), "shingle"
        )
        .filter(col("family") != col("other_family"))
        .select("shingle", explode("blocks").alias("here"), "other_blocks")
        .select("shingle", "here", explode("other_blocks").alias("there"))
    )


def visits(
    probing: DataFrame, meetings: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Replicate each row for every `other` block that may contain a match, given the block pairs in `meetings`."""

    def replicate_rows(
        block: pa.Table, candidate_blocks: pa.Table
    ) -> Iterator[Columns]:
        probes = Incidence(*flatten_values(block["probes"]))
        sizes = block["size"].to_numpy()[:, None]
        for batch in candidate_blocks.to_batches(_CANDIDATES_PER_PRODUCT):
            is_candidate = (
                probes.overlaps(Incidence(*flatten_values(batch["probes"]))) > 0
            )
            is_candidate &= 100 * sizes >= join.percent * batch["smallest"].to_numpy()
            is_candidate &= join.percent * sizes <= 100 * batch["largest"].to_numpy()
            for other_block_id, row_mask in zip(
                batch["other"].to_numpy(), is_candidate.T
            ):
                candidate_rows = block.select(ROW_COLUMNS).filter(row_mask)
                yield *candidate_rows.columns, np.full(
                    len(candidate_rows), other_block_id
                )

    pairs_df = (
        meetings.filter(
            100 * col("here.largest") >= join.percent * col("there.smallest")
        )
        .filter(100 * col("there.largest") >= join.percent * col("here.smallest"))
        .groupBy(col("here.block").alias("block"), col("there.block").alias("other"))
        .agg(
            collect_list("shingle").alias("probes"),
            F.min("there.smallest").alias("smallest"),
            F.max("there.largest").alias("largest"),
        )
    )
    return map_block_pairs(
        probing,
        pairs_df,
        ["block"],
        replicate_rows,
        f"{probing.select(ROW_COLUMNS).schema.toDDL()}, other long",
    )


def multiply_tiles(
    diagonal_df: DataFrame, off_diagonal_df: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return (node, links, neighbour) for each matched row in each tile, where `links` counts its matching documents.

    `neighbour` represents the row's connected component within the tile, so individual pairs are never emitted.
    """

    def multiply_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("block")
        split = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
        adjacency = np.zeros((len(tile), len(tile)), bool)
        if tile["low"][0] == tile["high"][0]:
            rows = join.incidence(tile["text"])
            adjacency[:] = join.links(rows, rows)
            np.fill_diagonal(adjacency, False)
        elif 0 < split < len(tile):
            rows = join.incidence(tile["text"][:split])
            columns = join.incidence(tile["text"][split:])
            adjacency[:split, split:] = join.links(rows, columns)
            adjacency[split:, :split] = adjacency[:split, split:].T
        matched = np.flatnonzero(adjacency.any(axis=1))
        copies = tile["copies"].to_numpy()
        counts = [copies[adjacency[row]].sum() for row in matched]
        # Using the lowest node as each root reduces the work of the later connected components step.
        order = (
            pc.sort_indices(pc.struct_field(tile["node"], "doc_id"))
            .to_numpy()
            .astype(np.int64)
        )
        return (
            tile["node"].take(matched),
            counts,
            tile["node"].take(find_component_roots(adjacency, order)[matched]),
        )

    node_type = off_diagonal_df.schema["node"].dataType.simpleString()
    rows_df = diagonal_df.select(*ROW_COLUMNS, col("block").alias("other")).union(
        off_diagonal_df
    )
    tiles_df = rows_df.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")
    return map_blocks(
        tiles_df,
        ["low", "high"],
        multiply_tile,
        f"node {node_type}, links long, neighbour {node_type}",
    )


def _probes_by_block(probing: DataFrame, *block_cols: Column) -> DataFrame:
    """Group by probe and block into `here`, a struct of the block id and the min and max size of the grouped rows."""
    stats = struct(
        "block", F.min("size").alias("smallest"), F.max("size").alias("largest")
    ).alias("here")
    return (
        probing.withColumn("shingle", explode("probes"))
        .groupBy("shingle", "block", *block_cols)
        .agg(stats)
    )
