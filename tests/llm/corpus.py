"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waitscope.sources.tables import create_literal_table

LONG_TEXT = " ".join(f"w{i * i % 7919}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "Ünïcode İstanbul \u212a ΟΔΟΣ e\u0301 \u0301x no\u00a0break em\u2003space 漢字かな 🙂🙂",
    "nul\x00byte \x1c separators\x85here, back\\slash <|endoftext|> <s> </s> <0x41> it's 12,345",
    "x" * 3000,
    LONG_TEXT,
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row digest keep_id group_size kept place fingerprint component_id words votes matches score "
    "size slot position role part ids statistics quality predicted vector distances section "
    "block count n phrase tokens weight copies set_id tree node leaf root proof width tile"
).split()


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    columns = {"doc_id": "bigint", "text": "string", "source": "string"}
    return create_literal_table(spark, columns, [(*row, None)[:3] for row in rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, which operators must accept and leave unchanged."""
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in extra_columns})


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = ["ta", "ne", "ri", "so", "mu", "ka", "lo", "vi", "de", "pa"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in TOKENIZER_DIR."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
