"""Test the token store against full-text encoding with the tokenizers library."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from waitscope.llm.batches import WordEncodingCache
from waitscope.llm.token_store import TokenStore, write_tokens

WORD_TOKENIZER = "word_bpe_49k.json"


def write(
    spark, output_dir, rows, tokenizer_name=WORD_TOKENIZER, end_id=1
) -> TokenStore:
    docs = with_conflicting_columns(corpus(spark, rows))
    by_word = tokenizer_name == WORD_TOKENIZER
    return write_tokens(
        docs,
        str(output_dir),
        get_tokenizer_path(tokenizer_name),
        end_id,
        by_word=by_word,
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_ids_round_trip_in_document_order(
    spark, tmp_path, configure, name, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "the \x01 divider\x01"]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(200)]
    rows = [
        (None, "no id"),
        (-3, "a tie"),
        (-3, "b tie"),
        (-3, "b tie"),
        *enumerate(texts),
    ]
    store = write(spark, tmp_path, rng.sample(rows, len(rows)), name, end_id)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    expected = list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    assert store.read().orderBy("start").collect() == expected
    assert len(list(tmp_path.glob("frames/*.bin"))) > 1

    subset_df = store.read(store.index().filter("doc_id IN (3, 4, 100)"))
    assert sorted(subset_df.collect()) == [
        row for row in expected if row[0] in (3, 4, 100)
    ]


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    rng = random.Random(5)
    store = write(
        spark, tmp_path, [(n, generate_text(rng, 40, 200)) for n in range(1500)]
    )
    stored_bytes = sum(shard.stat().st_size for shard in tmp_path.glob("frames/*.bin"))
    buffers = (
        pa.array(row.ids, pa.uint16()).buffers()[1] for row in store.read().collect()
    )
    assert stored_bytes < 0.8 * sum(
        len(zstandard.compress(buffer)) for buffer in buffers
    )


def test_corpus_without_short_documents_round_trips(spark, tmp_path):
    [row] = write(spark, tmp_path, [(1, "long " * 5000)]).read().collect()
    assert row.ids == [row.ids[0]] * 5000 + [1]


def test_ignores_orphaned_shards_and_rejects_overwrite_and_wrong_dictionary(
    spark, tmp_path
):
    store = write(spark, tmp_path, [(1, "first"), (2, "second")])
    # Simulate a partial shard left by a task attempt that failed mid-write.
    (tmp_path / "frames" / "0000000-lost.bin").write_bytes(b"half a shard")
    assert store.read().count() == 2
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, [(3, "third")])
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="dictionary"):
        store.read().collect()


def test_cache_eviction_does_not_change_results():
    cache = WordEncodingCache(
        lambda words: pa.array(map(str.upper, words), pa.binary()), capacity=300
    )
    for start in range(0, 40, 2):
        texts = [[f"a{start}", "the", f"a{start + 1}"], [], ["the", "y" * 99]]
        assert cache.encode(pa.array(texts)).to_pylist() == [
            "".join(words).upper().encode() for words in texts
        ]
    assert 0 < cache._known.nbytes <= 300


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert write(spark, tmp_path, []).read().isEmpty()


def test_trains_dictionary_for_corpus_of_long_documents(spark, tmp_path, caplog):
    rng = random.Random(9)
    write(
        spark,
        tmp_path / "long",
        [(n, generate_text(rng, 2000 if n else 9)) for n in range(100)],
    )
    dictionary = (tmp_path / "long" / "dictionary.zdict").read_bytes()
    assert (
        zstandard.ZstdCompressionDict(dictionary).dict_id() and "raw" not in caplog.text
    )
    write(spark, tmp_path / "few", [(1, "one")])
    assert "raw dictionary" in caplog.text
