"""Test the built-in corpus queries against reference SQL and the sample tables' labels."""

import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows, get_reference_sql
from waitscope.llm import queries

QUERIES_WITH_REFERENCE_SQL = [
    queries.exact_duplicates,
    queries.nearest_vectors,
    queries.language_model_scores,
    queries.license_scan,
    queries.source_mix,
    queries.phrase_collocations,
    queries.similar_documents,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.sql(
            """CREATE MACRO ascii_lower(text) AS translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
        )
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(Path(small_dir, f"{table}.parquet"))).to_view(
                table
            )
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(query(spark, small_dir).select(*expected.column_names), expected)


def test_quality_classifier_recall_on_held_out_labels(spark, medium_dir):
    labels = queries.read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[1] > 0.97 and recalls[0] > 0.85


def test_all_sample_documents_round_trip(spark, small_dir):
    rows = queries.sentence_pieces(spark, small_dir).select("round_trip").collect()
    assert rows == [(True,)] * queries.read_corpus_table(spark, small_dir).count()


def test_token_file_offsets_are_contiguous(spark, small_dir):
    rows = sorted(queries.token_files(spark, small_dir).collect())
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_exact_duplicates_share_fingerprint_and_group(spark, small_dir):
    simhash_by_id = {
        row.doc_id: row for row in queries.near_duplicates(spark, small_dir).collect()
    }
    for row in queries.exact_duplicates(spark, small_dir).collect():
        assert simhash_by_id[row.doc_id][1:] == simhash_by_id[row.keep_id][1:]
        assert (
            f"{int(simhash_by_id[row.doc_id].fingerprint, 16):016x}"
            == simhash_by_id[row.doc_id].fingerprint
        )
