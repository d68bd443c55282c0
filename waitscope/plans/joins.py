"""Join and union helpers that make no assumptions about table size or key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from waitscope.plans.resources import (
    estimate_size_bytes,
    materialize_with_aggregates,
    get_int_setting,
)

# A catalog is a small, curated dimension table, such as procedures or metrics.
CATALOG_MAX_BYTES = 4 * 1024 * 1024
CATALOG_MAX_MEMBERS = 100_000

MEASURED_MAX_BYTES = 32 * 1024 * 1024

TILE_ROWS_SETTING = "spark.waitscope.tileRows"
DEFAULT_TILE_ROWS = 512


def broadcast_catalog(catalog: DataFrame) -> DataFrame:
    """Add a broadcast hint if the catalog fits `CATALOG_MAX_BYTES`; otherwise let Spark decide."""
    return (
        broadcast(catalog)
        if estimate_size_bytes(catalog) <= CATALOG_MAX_BYTES
        else catalog
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a materialized DataFrame with a flat schema is small enough to broadcast."""
    [size_bytes] = rows.agg(_estimate_size_bytes(rows)).first()
    return (size_bytes or 0) <= MEASURED_MAX_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a flat schema and add a broadcast hint if it is small enough.

    Spark estimates an aggregate at about the size of its input, and would shuffle the other
    side of a join before runtime statistics are available. The size is measured during the write.
    """
    rows, [size_bytes] = materialize_with_aggregates(rows, _estimate_size_bytes(rows))
    return broadcast(rows) if (size_bytes or 0) <= MEASURED_MAX_BYTES else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `rows` with a broadcast semi join on all columns of `keys_df`, avoiding a shuffle.

    If `keys_df` is too large to broadcast, all rows are kept, so the caller must still filter.
    """
    keys_df, [size_bytes] = materialize_with_aggregates(
        keys_df, _estimate_size_bytes(keys_df)
    )
    if (size_bytes or 0) > MEASURED_MAX_BYTES:
        return rows
    return lookup_join(rows, broadcast(keys_df), keys_df.columns, "left_semi")


def cross_join_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross join `rows` with a catalog of bounded size, without shuffling `rows`.

    The query fails if the catalog has more than `CATALOG_MAX_MEMBERS` rows. The check collects at
    most one row beyond that limit.
    """
    size_limit_error = raise_error(
        f"A catalog may have at most {CATALOG_MAX_MEMBERS} members"
    )
    catalog_array = when(count("*") > CATALOG_MAX_MEMBERS, size_limit_error).otherwise(
        collect_list(struct(*catalog.columns))
    )
    catalog_subquery = (
        catalog.limit(CATALOG_MAX_MEMBERS + 1).agg(catalog_array).scalar()
    )
    return rows.withColumn("_members", catalog_subquery).select(
        *rows.columns, inline("_members")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `lookup_df` on `keys` with null-safe equality, tolerating skew on one side.

    Spark broadcasts a side if its runtime size allows. Otherwise it shuffles both sides and
    splits skewed partitions. Skew handling only applies when the join has its own shuffles and
    no downstream step reuses its partitioning; the null-safe comparison ensures both.

    Keys in `never_null` use plain equality, which allows predicate pushdown to both sides.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'=' if key in never_null else '<=>'} {alias}"
        for key, alias in key_aliases.items()
    )
    joined = rows.join(lookup_df.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def shuffle_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, so that underestimated inputs are not broadcast.

    Spark estimates exploded or widened rows at about the size of their source files.
    """
    return lookup_join(rows, lookup_df.hint("merge"), keys, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides at once.

    Such a key produces far more output than input, which Spark's skew handling cannot detect.
    Its rows on each side are hashed into salt buckets of about `spark.waitscope.tileRows` rows,
    and each pair of buckets (a tile) gets its own join key. Each side is read twice, so pass
    inputs that are cheap to compute or materialized.
    """
    tile_rows = get_int_setting(left.sparkSession, TILE_ROWS_SETTING, DEFAULT_TILE_ROWS)
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, lit(False).alias("_is_left"))
    )
    skewed_keys, [skewed_key_count] = materialize_with_aggregates(
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"count_if(_is_left) / {tile_rows} AS _height"),
            expr(f"count_if(NOT _is_left) / {tile_rows} AS _width"),
        )
        .filter("_height * _width > 1")
        .selectExpr(
            *keys, "ceil(_height) AS _left_strips", "ceil(_width) AS _right_strips"
        ),
        count("*"),
    )
    if not skewed_key_count:
        return lookup_join(left, right, keys, "inner")
    salted_keys = [*keys, "_left_strip", "_right_strip"]

    def add_salt_columns(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), coalesce(f"_{side}_strips", lit(1)))
        other_side_salts = expr(f"sequence(0L, coalesce(_{other_side}_strips, 1) - 1)")
        return lookup_join(rows, skewed_keys, keys).select(
            *rows.columns,
            salt.alias(f"_{side}_strip"),
            explode(other_side_salts).alias(f"_{other_side}_strip"),
        )

    salted_right = add_salt_columns(right, "right", "left").hint("merge")
    joined = lookup_join(
        add_salt_columns(left, "left", "right"), salted_right, salted_keys, "inner"
    )
    return joined.drop("_left_strip", "_right_strip")


def labelled_union(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames by name, adding each one's label as the first column, `label_col`."""
    labelled_dfs = (
        rows.select(lit(label).alias(label_col), "*")
        for label, rows in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _estimate_size_bytes(rows: DataFrame) -> Column:
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return F.sum(octet_length(concat_ws("", *string_columns)) + 16 * len(rows.columns))
