"""Exact similarity self-join of texts on the Jaccard similarity of their word shingles.

Implements PPJoin+ (Xiao et al., 2008). Each set is sorted from rare shingles to common ones (see
`shingles`). Two sets with enough overlap must share a shingle within a short prefix of each, so
prefix shingles are the join key. A match is dropped if the set sizes differ too much (length
filter) or if too few shingles follow it (positional filter). The remaining matches are deduplicated
to one row per pair, and their suffixes are compared segment by segment (suffix filter) before the
exact intersection is computed.

Identical texts are deduplicated before the join, and the posting lists of frequent prefix shingles
are split into tiles. To find connected components, each set is first compared with a few likely
matches. The full join then only pairs sets that are not yet connected, which avoids an all-pairs
comparison within a large cluster of near-duplicates.

Only A to Z are lowercased, and words are split on ASCII whitespace. A text shorter than one shingle
becomes a single shingle. A null text, or one without words, has an empty set and matches nothing,
not even its duplicates. A very long text is loaded whole and needs about 15 times its size in task
memory. Duplicate rows each get a result, and extra columns are ignored. A null id is used as the
component id only if the component has no other id. Empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
)

from waitscope.llm.batches import list_offsets
from waitscope.llm.components import find_component_roots
from waitscope.llm.shingles import ShingleSets, build_shingle_sets
from waitscope.plans.joins import lookup_join, tiled_join
from waitscope.plans.resources import SHUFFLE_CLEANUP_CONFIG, configured, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Number of likely matches each set is compared with first. Affects performance, never the result.
NUM_LEADERS = 3

_PAIR_KEY = ("set_id", "other_set_id")
_SUFFIX_SEGMENTS = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join of a prepared corpus that links texts with a similarity of at least `percent`."""

    corpus: ShingleSets
    percent: int

    def components(self, num_leaders: int = NUM_LEADERS) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest document id in the connected component.
        """
        members, texts, sets = self.corpus
        with configured(sets.sparkSession, SHUFFLE_CLEANUP_CONFIG):
            postings = self._postings()
            leader_pairs = stored(self._leader_pairs(postings, num_leaders), "pairs")
            roots = find_component_roots(_to_edges(self._verified(leader_pairs)))
            remaining_pairs = self._pairs_across(_with_root(postings, roots))
            remaining_pairs = remaining_pairs.join(
                leader_pairs, [*_PAIR_KEY], "left_anti"
            )
            edges = _to_edges(self._verified(stored(remaining_pairs, "pairs")))
            roots = find_component_roots(edges.union(roots.select("node", "root")))
            text_roots = _with_root(sets.drop("tokens").join(texts, "digest"), roots)
            text_roots = stored(text_roots, "components")
        min_ids = text_roots.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
        return lookup_join(
            members, lookup_join(text_roots, min_ids, ["root"]), ["digest"]
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size > 0, smallest_id, doc_id) AS component_id",
        )

    def links(self) -> "Links":
        """Return all links between distinct texts, up to n^2 / 2 for n near-duplicates."""
        postings = self._postings()
        pairs = _deduplicate_pairs(self._matches(postings, postings))
        return Links(self.corpus, stored(self._verified(pairs), "links"))

    def _postings(self) -> DataFrame:
        """Return one posting per prefix `token` of each set, with the set's `size`.

        `rest` is the length of the suffix starting at that token, and `reach` is the largest size
        another set can have for that suffix to still provide the required overlap.
        """
        prefix_length = f"size(tokens) - ({self.percent} * size - 1) DIV 100"
        return (
            self.corpus.sets.filter("size(tokens) > 0")
            .selectExpr(
                "set_id",
                "size",
                "size(tokens) AS shared",
                f"posexplode(slice(tokens, 1, int({prefix_length}))) AS (place, token)",
            )
            .selectExpr("token", "set_id", "size", "shared - place AS rest")
            .withColumn(
                "reach", expr(f"rest * {100 + self.percent}L DIV {self.percent} - size")
            )
        )

    def _may_link(self) -> Column:
        """Build the length and positional filter predicate for two postings of the same token."""
        size_cols = ("size", "other_size")
        length_filter = 100 * least(*size_cols) >= self.percent * greatest(*size_cols)
        return length_filter & expr("other_size <= reach AND size <= other_reach")

    def _matches(self, larger: DataFrame, smaller: DataFrame) -> DataFrame:
        """Join postings on `token`. A shorter prefix suffices for the smaller set of a pair."""
        joined = tiled_join(
            larger, _with_other_prefix(smaller.filter("reach >= size")), ["token"]
        )
        is_ordered = struct("size", "set_id") > struct(
            col("other_size").alias("size"), col("other_set_id").alias("set_id")
        )
        return joined.filter(is_ordered & self._may_link())

    def _leader_pairs(self, postings: DataFrame, num_leaders: int) -> DataFrame:
        """Pair each set with the most frequent leaders of its prefix tokens.

        A token's leader is the set in which it appears earliest. Among near-duplicates, that is
        the set with the fewest edits.
        """
        others = _with_other_prefix(postings)
        rank_key = struct(expr("other_rest / other_size AS lead"), *others.columns[1:])
        leaders = (
            others.groupBy("token")
            .agg(F.max(rank_key).alias("leader"))
            .select("token", "leader.*")
        )
        rank_window = Window.partitionBy("set_id").orderBy(
            desc("count"), "other_set_id"
        )
        top_pairs = (
            lookup_join(postings, leaders.hint("merge"), ["token"], "inner")
            .filter(expr("set_id <> other_set_id") & self._may_link())
            .groupBy(*_PAIR_KEY, "size", "other_size")
            .count()
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= num_leaders)
        )
        # A pair may share earlier tokens that have a different leader, so compare the full sets.
        return _deduplicate_pairs(
            top_pairs.selectExpr(*_PAIR_KEY, "size AS rest", "other_size AS other_rest")
        )

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return the candidate pairs whose sets have different component `root`s.

        For each token, postings in its largest component are never joined with each other.
        """
        multi_root_tokens = (
            postings.groupBy("token", "root")
            .agg(
                count("*").alias("members"),
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
            )
            .groupBy("token")
            .agg(
                count("*").alias("roots"),
                F.max(struct("members", "root"))["root"].alias("largest"),
                F.min("least_size").alias("least_size"),
                F.max("most_reach").alias("most_reach"),
            )
            .filter("roots > 1")
        )
        flagged = stored(
            lookup_join(postings, multi_root_tokens.hint("merge"), ["token"], "inner")
            .filter("reach >= least_size AND size <= most_reach")
            .select(*postings.columns, expr("root = largest AS is_inside")),
            "postings",
        )
        in_largest = flagged.filter("is_inside")
        in_others = flagged.filter("NOT is_inside")
        matches = self._matches(in_others, flagged).unionByName(
            self._matches(in_largest, in_others)
        )
        return _deduplicate_pairs(matches.filter("root <> other_root"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their `intersection` and `union` sizes."""
        sets = self.corpus.sets.filter("size(tokens) > 0").select(
            "set_id", "size", "tokens"
        )
        for prefix, side in (("", sets), ("other_", _with_other_prefix(sets))):
            suffix_length = f"int(least({prefix}rest, size({prefix}tokens)))"
            pairs = lookup_join(
                pairs, side.hint("merge"), [f"{prefix}set_id"], "inner"
            ).withColumn(
                f"{prefix}tokens",
                expr(f"slice({prefix}tokens, -{suffix_length}, {suffix_length})"),
            )
        needed = expr(
            f"({self.percent} * (size + other_size) - 1) DIV {100 + self.percent} + 1"
        )
        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for the filter.
        overlap_udf = arrow_udf(_verify_overlaps, "bigint").asNondeterministic()
        return (
            pairs.withColumn(
                "intersection", overlap_udf("tokens", "other_tokens", needed)
            )
            .filter("intersection > 0")
            .selectExpr(
                *_PAIR_KEY, "intersection", "size + other_size - intersection AS union"
            )
        )


@dataclass(frozen=True)
class Links:
    """All similarity links in a corpus, materialized as pairs of distinct texts."""

    corpus: ShingleSets
    set_pairs: DataFrame

    def pairs(self) -> DataFrame:
        """Return `doc_id`, `other_id`, `intersection` and `union` for each link.

        Each text is identified by its smallest document id.
        """
        ids = self._texts().select("set_id", "first_id")
        id_pairs = lookup_join(
            lookup_join(self.set_pairs, ids, _PAIR_KEY[:1]),
            _with_other_prefix(ids),
            _PAIR_KEY[1:],
        )
        return id_pairs.selectExpr(
            "sort_array(array(first_id, other_first_id)) AS ids",
            "intersection",
            "union",
        ).selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "intersection", "union")

    def documents(self) -> DataFrame:
        """Return each input row with its `n_links` and the `text_id` identifying it in `pairs`."""
        texts = self._texts()
        edges = self.set_pairs.selectExpr(
            "stack(2, set_id, other_set_id, other_set_id, set_id) AS (set_id, other_set_id)"
        )
        neighbors = lookup_join(
            edges, _with_other_prefix(texts), _PAIR_KEY[1:]
        ).groupBy("set_id")
        link_counts = texts.join(
            neighbors.agg(F.sum("other_copies").alias("near")), "set_id", "left"
        )
        return lookup_join(self.corpus.members, link_counts, ["digest"]).selectExpr(
            "doc_id",
            "first_id AS text_id",
            "IF(size > 0, copies - 1, 0) + nvl(near, 0) AS n_links",
        )

    def _texts(self) -> DataFrame:
        return self.corpus.sets.drop("tokens").join(self.corpus.texts, "digest")


def prepare_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> JaccardJoin:
    """Materialize a corpus's sorted shingle sets for a similarity threshold of 1 to 100 percent."""
    if not 1 <= percent <= 100 or shingle_words < 1:
        raise ValueError(
            f"Cannot join shingles of {shingle_words} words at {percent} percent"
        )
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        return JaccardJoin(build_shingle_sets(docs, shingle_words, percent), percent)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"other_{name}" for name in df.columns)
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("set_id AS node", "other_set_id AS parent")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.withColumnRenamed("node", "set_id"), ["set_id"])
    return joined.withColumn("root", coalesce("root", "set_id"))


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    """Return one row per pair, larger id first, with both suffix lengths at the first match."""
    sides = "array(struct(set_id, rest), struct(other_set_id AS set_id, other_rest AS rest))"
    return (
        matches.selectExpr(f"array_max({sides}) AS own", f"array_min({sides}) AS other")
        .groupBy(
            col("own.set_id").alias("set_id"), col("other.set_id").alias("other_set_id")
        )
        .agg(F.max("own.rest").alias("rest"), F.max("other.rest").alias("other_rest"))
    )


def _verify_overlaps(lefts: pa.Array, rights: pa.Array, needed: pa.Array) -> pa.Array:
    """Return each pair's intersection size, or 0 if it is less than `needed`."""
    overlaps = np.zeros(len(needed), np.int64)
    pairs = zip(_to_numpy_arrays(lefts), _to_numpy_arrays(rights), needed.to_numpy())
    for i, (left, right, min_overlap) in enumerate(pairs):
        if _overlap_bound(left, right) >= min_overlap:
            overlap = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            overlaps[i] = overlap if overlap >= min_overlap else 0
    return pa.array(overlaps)


def _overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted arrays (suffix filter).

    Both are split at the same tokens. Each pair of segments overlaps by at most the shorter length.
    """
    left_ends = np.arange(1, _SUFFIX_SEGMENTS + 1) * len(left) // _SUFFIX_SEGMENTS
    left_ends = left_ends[left_ends > 0]
    right_ends = right.searchsorted(left[left_ends - 1], side="right")
    return np.minimum(
        np.diff(left_ends, prepend=0), np.diff(right_ends, prepend=0)
    ).sum()


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    offsets = list_offsets(list_array.value_lengths().to_numpy())
    return np.split(list_array.flatten().to_numpy(), offsets[1:-1])
