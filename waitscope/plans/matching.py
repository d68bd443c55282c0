"""Substring matching between search terms and names without a cross join.

Names are indexed by n-grams of a few fixed lengths. A name can only contain a search term if it
has all of the term's n-grams, so each term is joined on its rarest n-gram and the few resulting
candidates are then checked against the full term.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from waitscope.functions.text import contains
from waitscope.plans.joins import lookup_join, shuffle_lookup_join
from waitscope.plans.resources import materialize

# Length 0 handles search terms that consist only of wildcards.
GRAM_LENGTHS = [0, 1, 2, 4, 8, 16]


def match_by_substring(
    searches_df: DataFrame, search: str, names: DataFrame, name: str
) -> DataFrame:
    """Join each distinct value of the `search` column to the rows of `names` that contain it.

    Matching is case-insensitive. `%` matches any text and `_` matches a single character.
    """
    return _matches(*_build_ngram_index(searches_df, search, names, name), search, name)


def first_substring_match(
    searches_df: DataFrame, search: str, names: DataFrame, name: str, key: str
) -> DataFrame:
    """Return each distinct search term with the minimum `key` among the names that contain it.

    `key` must be unique. Each term is first checked against only its minimum-key candidate. This
    resolves short and wildcard terms, which match nearly every name, without a large join fan-out.
    """
    postings_df, rarest_ngrams_df = _build_ngram_index(
        searches_df, search, names, name, F.min(key).alias(key)
    )
    is_match = contains(name, col(search))
    first_pass_df = materialize(
        lookup_join(rarest_ngrams_df, names, [key], "inner").withColumn(
            "_fits", is_match
        )
    )
    unmatched_df = first_pass_df.filter("NOT _fits").select(search, "_gram")
    second_pass_df = (
        _matches(postings_df, unmatched_df, search, name)
        .groupBy(search)
        .agg(F.min(key).alias(key))
    )
    return first_pass_df.filter("_fits").select(search, key).unionByName(second_pass_df)


def _build_ngram_index(
    searches_df: DataFrame,
    search: str,
    names: DataFrame,
    name: str,
    *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the names indexed by searched `_gram`, and each term's rarest n-gram with its `aggregates`."""
    # Drop search terms that require more characters than the longest name has; they cannot match.
    required_length = F.length(replace(lower(search), lit("%")))
    max_name_length = names.agg(F.max(F.length(lower(name)))).scalar()
    valid_searches_df = (
        searches_df.select(search).filter(required_length <= max_name_length).distinct()
    )
    # Use a surrogate ID: copying the term onto each of its n-grams would be quadratic in its length.
    searches_with_id_df = materialize(
        valid_searches_df.withColumn("_number", monotonically_increasing_id())
    )
    search_ngrams_df = materialize(_build_search_ngrams(searches_with_id_df, search))
    name_ngrams_df = names.withColumn("_length", explode(lit(GRAM_LENGTHS))).select(
        *names.columns, explode(_extract_ngrams(lower(name))).alias("_gram")
    )
    postings_df = lookup_join(
        name_ngrams_df,
        search_ngrams_df.select("_gram").distinct(),
        ["_gram"],
        "left_semi",
    )
    ngram_stats_df = postings_df.groupBy("_gram").agg(
        count("*").alias("_names"), *aggregates
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    rarest_ngrams_df = (
        lookup_join(search_ngrams_df, ngram_stats_df.hint("merge"), ["_gram"])
        .groupBy("_number")
        .agg(
            F.min(struct("_names", *ngram_stats_df.drop("_names").columns)).alias(
                "_rarest"
            )
        )
    )
    with_terms_df = shuffle_lookup_join(
        searches_with_id_df, rarest_ngrams_df, ["_number"], "inner"
    )
    return postings_df, with_terms_df.select(search, "_rarest.*")


def _matches(
    postings_df: DataFrame, rarest_ngrams_df: DataFrame, search: str, name: str
) -> DataFrame:
    candidates_df = lookup_join(
        postings_df, rarest_ngrams_df.hint("merge"), ["_gram"], "inner"
    )
    matched_df = candidates_df.filter(contains(name, col(search)))
    return matched_df.select(search, *postings_df.drop("_gram").columns)


def _build_search_ngrams(searches_df: DataFrame, search: str) -> DataFrame:
    """Return each search term's n-grams, using the longest indexed length that avoids its wildcards."""
    segments = split(lower(search), "[%_]")
    max_segment_length = array_max(
        transform(segments, lambda segment: F.length(segment))
    )
    ngram_length = array_max(
        F.filter(lit(GRAM_LENGTHS), lambda size: size <= col("_longest"))
    )
    return (
        searches_df.withColumn("_longest", max_segment_length)
        .withColumn("_length", ngram_length)
        .withColumn("_piece", explode(array_distinct(segments)))
        .select("_number", explode(_extract_ngrams(col("_piece"))).alias("_gram"))
    )


def _extract_ngrams(text: Column) -> Column:
    """Return the distinct n-grams of `_length` characters, or null if the text is shorter."""
    length = col("_length")
    last_start = F.length(text) - length + 1
    ngrams = transform(
        sequence(lit(1), last_start), lambda start: text.substr(start, length)
    )
    return when(last_start >= 1, array_distinct(ngrams))
