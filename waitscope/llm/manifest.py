"""Merkle manifest for a corpus: a single root hash plus an inclusion proof for every document.

A document's leaf hash is the SHA-256 of its fields, each serialized as `-` if null and otherwise
as its UTF-8 length, a colon and its value. Leaves are sorted by id within each source. Until one
node remains, each group of `fan_out` nodes (including a smaller final group) is replaced by the
hash of its concatenated hex digests. This yields the source's subroot. The subroots, sorted by
source with nulls first, are combined the same way into the root. A proof lists the sibling hashes
on the path from a leaf to the root.

Siblings are found without a group-by. Each node is stored in the row of its first leaf, so its
siblings are at fixed offsets: `lag` and `lead` fetch them, the node's child index and group size
mask out non-siblings, and the parent hash is computed in the first child's row. Each window
partition is one tile, a subtree of at most `TILE_ROWS` nodes, and all its levels are computed
after a single shuffle. The tile roots are the input nodes of the next tier. Large sources are
distributed across all tasks, and document text is never shuffled.

Null and empty fields hash differently, and text of any length is hashed in full during the scan.
Every row becomes a leaf: null ids sort first, and duplicate ids are ordered by leaf hash. Other
columns are ignored. Empty input produces no entries and no root.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    transform,
    when,
)

from waitscope.llm.columns import doc_id
from waitscope.plans.joins import broadcast_if_small, lookup_join
from waitscope.plans.resources import materialize, materialize_with_aggregates, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
TILE_ROWS = 1024

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class _MerkleTiling:
    """Builds Merkle trees tile by tile.

    Input rows have a `tree` key, a `position`, the tree's `width` and a `node` hash.
    """

    fan_out: int
    levels: int

    def tops(self, nodes: DataFrame) -> DataFrame:
        """Return the root of each tile as the input nodes of the next tier."""
        tile_size = self.fan_out**self.levels
        first_rows = self._climbed(nodes).filter(f"position % {tile_size} = 0")
        width = f"(width - 1) DIV {tile_size} + 1 AS width"
        return first_rows.selectExpr("tree", "tile AS position", width, "top AS node")

    def with_proofs(self, nodes: DataFrame, tile_roots: DataFrame) -> DataFrame:
        """Join each node to its tile root and prepend the in-tile steps to that root's `proof`."""
        fill_window = self._in_tile().rowsBetween(Window.unboundedPreceding, 0)
        steps = (
            last(f"step_{level}", True).over(fill_window)
            for level in range(self.levels)
        )
        tile_steps = array_compact(array(*steps)).alias("steps")
        return (
            self._climbed(nodes)
            .select(*nodes.columns, "tile", tile_steps)
            .join(
                tile_roots.withColumnRenamed("position", "tile").hint("merge"),
                ["tree", "tile"],
            )
            .withColumn("proof", concat("steps", "proof"))
            .drop("tile", "steps")
        )

    def rooted(self, nodes: DataFrame) -> DataFrame:
        """Add the `root` hash of each node's tree and the node's inclusion `proof`."""
        nodes, [max_width] = materialize_with_aggregates(nodes, F.max("width"))
        if (max_width or 0) <= 1:
            return nodes.selectExpr("*", "node AS root", f"{_EMPTY_PROOF_SQL} AS proof")
        tile_roots = self.rooted(self.tops(nodes)).select(
            "tree", "position", "root", "proof"
        )
        return materialize(self.with_proofs(nodes, tile_roots))

    def _climbed(self, nodes: DataFrame) -> DataFrame:
        """Hash each tile bottom-up, storing each node's siblings in its row as `step_<level>`."""
        tile = expr(f"position DIV {self.fan_out**self.levels}")
        df = nodes.withColumns({"tile": tile, "top": col("node")})
        window = self._in_tile()
        offsets = range(1, self.fan_out)
        for level in range(self.levels):
            stride, step = self.fan_out**level, col(f"step_{level}")
            index = expr(f"position DIV {stride}")
            count = expr(f"(width - 1) DIV {stride} + 1")
            child_index = index % self.fan_out
            group_size = least(lit(self.fan_out), count - (index - child_index))
            before = (
                when(child_index >= d, lag("top", d * stride).over(window))
                for d in offsets
            )
            after = (
                when(child_index + d < group_size, lead("top", d * stride).over(window))
                for d in offsets
            )
            siblings = struct(
                concat_ws("", *reversed([*before])).alias("before"),
                concat_ws("", *after).alias("after"),
            )
            has_parent = (count > 1) & (col("position") % stride == 0)
            parent = when(
                has_parent & (child_index == 0), _sha256_concat(col("top"), step.after)
            )
            df = df.withColumn(f"step_{level}", when(has_parent, siblings))
            df = df.withColumn("top", parent.when(count == 1, col("top")))
        return df

    @staticmethod
    def _in_tile() -> WindowSpec:
        return Window.partitionBy("tree", "tile").orderBy("position")


@dataclass(frozen=True)
class Manifest:
    """The persisted `leaves` of a corpus, plus `tiles` with each tile's proof up to the root."""

    leaves: DataFrame
    tiles: DataFrame
    fields: Sequence[str]
    tiling: _MerkleTiling

    def root(self) -> str | None:
        """Return the root hash of the corpus, which is the value to publish or sign."""
        tile = self.tiles.select("root").first()
        return tile and tile.root

    def subroots(self) -> DataFrame:
        """Return each `source` with its number of `documents` and its `subroot`."""
        first_leaves = self.leaves.filter("position = 0").join(
            self.tiles, ["tree", "position"]
        )
        return first_leaves.selectExpr("source", "width AS documents", "subroot")

    def entries(self) -> DataFrame:
        """Return `doc_id`, `source`, `leaf`, `subroot`, `root` and `proof` for every document.

        A proof has one step per level, holding the sibling hashes `before` and `after` the node.
        """
        return self._entries(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `entries` with a `folded_root` recomputed from `docs` and a `verified` flag.

        If several rows in `docs` share an entry's id, an unmodified one takes precedence. If no
        row has that id, `folded_root` is null.
        """
        doc_hashes = stored(
            docs.select(doc_id(), leaf_hash(self.fields).alias("node")).distinct(),
            "copies",
        )
        intact = doc_hashes.withColumn("intact", col("node"))
        fallback_hashes = doc_hashes.groupBy("doc_id").agg(
            F.min("node").alias("altered")
        )
        joined = lookup_join(
            lookup_join(self.leaves, intact, ["doc_id", "node"]),
            fallback_hashes,
            ["doc_id"],
        )
        joined = joined.select(
            *self.leaves.columns, coalesce("intact", "altered").alias("copy")
        )
        return (
            self._entries(joined, "copy")
            .withColumn("folded_root", root_from_proof(col("copy"), col("proof")))
            .withColumn("verified", expr("folded_root <=> root"))
            .drop("copy")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `leaf` for the rows of `docs` that were added or modified."""
        known_hashes = self.leaves.select(col("node").alias("leaf"))
        return lookup_join(
            docs.select(doc_id(), leaf_hash(self.fields)),
            known_hashes,
            ["leaf"],
            "left_anti",
        )

    def _entries(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        return self.tiling.with_proofs(leaves, self.tiles).selectExpr(
            "doc_id", "source", "node AS leaf", "subroot", "root", "proof", *extra_cols
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
    tile_rows: int = TILE_ROWS,
) -> Manifest:
    """Build a Merkle tree per `source` from each row's `fields`, then combine them into one."""
    if not 2 <= fan_out <= tile_rows:
        raise ValueError(f"The fan-out must be from 2 to {tile_rows}, not {fan_out}")
    levels = max(
        level for level in range(tile_rows.bit_length()) if fan_out**level <= tile_rows
    )
    tiling = _MerkleTiling(fan_out, levels)
    # Non-null key that preserves the sort order of `source`, with nulls first.
    tree_key = coalesce(concat(lit("="), "source"), lit("")).alias("tree")
    hashed = stored(
        docs.select(tree_key, doc_id(), "source", leaf_hash(fields).alias("node")),
        "leaves",
    )
    leaves = _with_positions(hashed, "doc_id", "node")

    tiles = tiling.rooted(tiling.tops(leaves))
    subroots = tiles.filter("position = 0").selectExpr(
        "'' AS tree", "tree AS name", "root AS node"
    )
    sources = tiling.rooted(_with_positions(subroots, "name"))
    source_proofs = sources.selectExpr("name AS tree", "root", "proof AS onward")
    tile_proofs = lookup_join(
        tiles.withColumnRenamed("root", "subroot"), source_proofs, ["tree"]
    ).selectExpr(
        "tree", "position", "subroot", "root", "concat(proof, onward) AS proof"
    )
    return Manifest(leaves, stored(tile_proofs, "tiles"), fields, tiling)


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 leaf hash of a row's length-prefixed `fields`."""
    values = (col(name).cast("string") for name in fields)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _sha256_concat(*(coalesce(field, lit("-")) for field in prefixed)).alias(
        "leaf"
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf hash and its proof. This is all a verifier needs."""
    return aggregate(
        proof, leaf, lambda node, step: _sha256_concat(step.before, node, step.after)
    )


def proof_digest(proof: Column) -> Column:
    """Hash a proof's siblings, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step.before, step.after))
    return _sha256_concat(array_join(siblings, ""))


def _sha256_concat(*cols: Column) -> Column:
    return sha2(concat(*cols), 256)


def _with_positions(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Add each node's zero-based `position` in its tree and the tree's `width`.

    Nodes are numbered within range partitions, so the window only processes partition sizes.
    """
    sorted_nodes = nodes.repartitionByRange("tree", *order_cols).sortWithinPartitions(
        "tree", *order_cols
    )
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    partitioned = stored(sorted_nodes.withColumns(id_cols), "slices")
    tree_window = Window.partitionBy("tree")
    offset = F.sum("size").over(tree_window.orderBy("slice")) - col("last") - 1
    width = F.sum("size").over(tree_window)
    partition_offsets = (
        partitioned.groupBy("tree", "slice")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select("tree", "slice", offset.alias("shift"), width.alias("width"))
    )
    return lookup_join(
        partitioned, broadcast_if_small(partition_offsets), ["tree", "slice"]
    ).selectExpr(*nodes.columns, "serial + shift AS position", "width")
