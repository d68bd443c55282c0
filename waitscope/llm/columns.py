"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def in_fold(fold: int) -> Column:
    """Return whether the id string's CRC-32 modulo `NUM_FOLDS` is `fold`; false for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % NUM_FOLDS).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key: str, size: int) -> pa.Table:
    """Collect at most `size` rows, sampled by the hash of `key`, into an Arrow table.

    The tasks emit about `size` rows in total, regardless of the number of partitions.
    """
    sampled = df.filter(pmod(xxhash64(key), lit(max(1, df.count() // size))) == 0)
    return sampled.orderBy(xxhash64(key), *df.columns).limit(size).toArrow()


def wrap_in_struct(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `extra_columns`."""
    return df.select(struct("*").alias("row"), *extra_columns)
