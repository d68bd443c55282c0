"""From raw documents to token ids: filter, deduplicate twice, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. Every
stage except the last preserves its input columns.

The first stage drops null and blank texts; later stages treat any they receive as empty strings.
Nulls in other columns pass through, and a null source is mixed like any other source. Duplicate
rows are removed by exact deduplication, ties are broken by the smallest id, very long texts are
not truncated, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waitscope import build_session
from waitscope.llm import exact_dedup, mixing, quality, queries, simhash
from waitscope.plans.resources import run_checkpointed_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return quality.drop_low_quality(docs, queries.fit_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return queries.plan_default_mix(docs).documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and verify that decoding round-trips.

    Train on the rows in `mix_position` order so that every prefix matches the source weights.
    """
    return queries.encode_and_verify(
        mixing.get_texts_with_position(docs), "mix_position"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage is checkpointed to the shared directory. A checkpoint is deleted once the next one
    has been written.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_checkpointed_steps(queries.read_corpus_table(spark, sf_dir), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
