"""Predefined corpus queries that run each operator over a full table with default parameters.

Each `<NAME>_SQL` constant is a DuckDB reference query for the model-independent columns of the
corresponding function. Only the tests run it. Tokenizer files are read from `tokenizer_dir`,
falling back to the directory in the TOKENIZER_DIR environment variable.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    lit,
    lower,
    lpad,
    row_number,
    size,
)

from waitscope.llm import (
    collocations,
    exact_dedup,
    jaccard,
    language_model,
    licenses,
    mixing,
    pieces,
    pivot_search,
    quality,
    simhash,
    token_store,
)
from waitscope.llm.columns import in_fold
from waitscope.llm.license_templates import BASE_TEMPLATES
from waitscope.plans.resources import repartition_if_small, stored, new_work_folder
from waitscope.sources.tables import table_path

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
PHRASES_PER_LANGUAGE = 2000

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_duplicate_groups(read_corpus_table(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized
    FROM documents)
WINDOW copies AS (PARTITION BY normalized)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum."""
    store = token_store.write_tokens(
        spark.read.parquet(table_path(data_dir, "documents")),
        new_work_folder(spark, "tokens"),
        _resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
        by_word=True,
    )
    return store.read(packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(read_corpus_table(spark, data_dir))


def encode_and_verify(
    docs: DataFrame, *passthrough_cols: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens`, `decoded_sha256`, `round_trip` and the `passthrough_cols`."""
    model_path = _resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = pieces.encode(docs, model_path, *passthrough_cols, verify=True)
    summary_exprs = (
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr(
        "doc_id", "ids", *summary_exprs, "round_trip", *passthrough_cols
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th vector by quantized inner product."""
    vectors = pivot_search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    is_query = col("vec_id") % QUERY_EVERY == 0
    return pivot_search.top_k(
        pivot_search.build_pivot_table(vectors), is_query, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 20
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of the corpus."""
    held_out = in_fold(LANGUAGE_MODEL_HELD_OUT_FOLD)
    scored = language_model.score_documents(
        read_corpus_table(spark, data_dir), ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


LANGUAGE_MODEL_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(regexp_extract_all(ascii_lower(text), '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, reporting match positions for the three base templates."""
    base_matches = F.filter(
        "matches", lambda match: match.template < len(BASE_TEMPLATES)
    )
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.start).cast("bigint").alias("first_word"),
        array_max(base_matches.start).cast("bigint").alias("last_word"),
        array_join(licenses.match_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_SCAN_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(ascii_lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
passages AS (
    SELECT doc_id, start, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)),
places AS (
    SELECT doc_id, start, label FROM passages JOIN (VALUES
        ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
        ('cc by nc ', 'cc-by-nc')) phrases(phrase, label) ON starts_with(passage, phrase))
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model fitted with 20% of the labels held out."""
    docs = read_corpus_table(spark, data_dir)
    statistics = stored(quality.compute_document_statistics(docs), "statistics")
    scored = quality.score_documents(
        statistics, quality.fit(statistics, _read_training_labels(spark, data_dir))
    )
    held_out = in_fold(QUALITY_HELD_OUT_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit a quality classifier on `docs` using the labels in `data_dir`, excluding the held-out fold."""
    labels = _read_training_labels(docs.sparkSession, data_dir)
    examples = quality.select_training_candidates(docs, labels)
    return quality.fit(quality.compute_document_statistics(examples), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target size and the words it contributes to the mix."""
    return plan_default_mix(read_corpus_table(spark, data_dir)).usage()


SOURCE_MIX_SQL = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, text, source FROM documents)
"""


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix that assigns `SOURCE_WEIGHTS` round-robin to sources sorted by name, nulls last."""
    sizes = mixing.compute_document_sizes(docs)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights = sizes.select("source").distinct().withColumn("weight", weight)
    return mixing.plan_mix(sizes, weights, MIX_VOLUME, MAX_EPOCHS)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top frequent phrases, ranked by collocation score."""
    counts = collocations.count_phrases(read_corpus_table(spark, data_dir))
    return collocations.top_collocations(
        collocations.score_collocations(counts), PHRASES_PER_LANGUAGE
    )


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS phrase
        FROM pieces, range(1, 6) lengths(k))
    GROUP BY ALL HAVING f >= 100),
spaced AS (SELECT *, ' ' || array_to_string(phrase, ' ') || ' ' AS spelt FROM frequent),
cuts AS (
    SELECT lang, phrase, f AS a, unnest(range(1, len(phrase))) AS k FROM spaced own
    WHERE NOT EXISTS (SELECT 1 FROM spaced longer WHERE longer.lang = own.lang
        AND longer.f >= own.f AND longer.spelt <> own.spelt AND contains(longer.spelt, own.spelt))),
scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component in the Jaccard similarity graph."""
    return jaccard.prepare_join(
        spark.read.parquet(table_path(data_dir, "documents"))
    ).components()


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place
        FROM split)
    QUALIFY place = 0 OR place + 5 <= n),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
"""


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~in_fold(QUALITY_HELD_OUT_FOLD)
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
