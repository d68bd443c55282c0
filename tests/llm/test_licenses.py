"""Test license scanning against a brute-force reference. The license notices are synthetic."""

import random
import re

import pytest

from tests.comparing import get_final_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_id,
    corpus,
    with_conflicting_columns,
)
from waitscope.llm import licenses
from waitscope.llm.license_templates import (
    BASE_TEMPLATES,
    LICENSE_WORD_PATTERN,
    TEMPLATES,
    Template,
)


def reference_matches(text: str | None) -> list[tuple[int, int]]:
    words = re.findall(LICENSE_WORD_PATTERN, (text or "").encode().lower().decode())
    matches = []
    for template_id, template in enumerate(TEMPLATES):
        (anchor, *other_phrases), window_size = (
            template.key_phrases,
            len(template.words) + licenses.SLACK_WORDS,
        )
        for start in (
            position for position, word in enumerate(words) if word == anchor[0]
        ):
            window = f" {' '.join(words[start : start + window_size])} "
            if words[start : start + len(anchor)] == anchor:
                if all(f" {' '.join(phrase)} " in window for phrase in other_phrases):
                    matches.append((start, template_id))
    phrases_by_match = {match: TEMPLATES[match[1]].key_phrases for match in matches}
    single_phrase_spans = [
        (start, len(phrases[0]))
        for (start, _), phrases in phrases_by_match.items()
        if len(phrases) == 1
    ]
    return sorted(
        (start, template_id)
        for (start, template_id), (anchor, *_) in phrases_by_match.items()
        if template_id < len(BASE_TEMPLATES)
        or not any(
            offset == start and length > len(anchor)
            for offset, length in single_phrase_spans
        )
    )


def test_finds_all_matches_in_random_notice_fragments(spark):
    rng = random.Random(11)

    def generate_fragment() -> str:
        words = rng.choice(TEMPLATES).words
        return " ".join(
            words[rng.choice([0, 0, 1, 3]) : rng.choice([None, None, -1, 4])]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(". ".join(generate_fragment() for _ in range(6)) for _ in range(200)),
    ]
    scanned_df = licenses.scan_licenses(
        with_conflicting_columns(corpus(spark, enumerate(texts)))
    )
    for row in scanned_df.collect():
        assert [match[:2] for match in row.matches] == reference_matches(
            texts[row.doc_id]
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.matches)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_final_plan(scanned_df))


def test_precomputed_idf_from_another_corpus_finds_same_matches(spark, monkeypatch):
    vocabulary = {word for template in TEMPLATES for word in template.words}
    idf = licenses.inverse_document_frequencies(
        corpus(spark, [(1, "mit cc nc")]), vocabulary
    )
    monkeypatch.delattr(licenses, "inverse_document_frequencies")
    text = "Released under the MIT License, or CC BY-NC-ND."
    [row] = licenses.scan_licenses(corpus(spark, [(1, text)]), idf=idf).collect()
    assert [match[:2] for match in row.matches] == reference_matches(text) != []


def test_returns_labels_match_positions_and_scores(spark):
    texts = [
        "Released under the MIT License.",
        "UNDER\nthe_mit-LICENSE, or cc by nc cc by nc",
        "under the mit licenses; under the mit\u00a0license; under the MİT license",
        "This work is licensed under the GNU General Public License, version 3.",
        "We wrote about the GNU General Public License, in version 33 of our paper.",
        f"{LONG_TEXT} Apache License, Version 2.0",
        None,
    ]
    rows = index_by_id(licenses.scan_licenses(corpus(spark, enumerate(texts))))
    expected_labels = [
        ["mit"],
        ["cc-by-nc", "mit"],
        [],
        ["gpl-3"],
        [],
        ["apache-2"],
        [],
    ]
    assert [rows[doc_id].labels for doc_id in range(7)] == expected_labels
    assert [match.start for match in rows[1].matches] == [0, 5, 8]
    assert rows[5].matches[0].start == 150_000
    assert rows[0].score == rows[3].score == 1 > rows[1].score > 0
    assert rows[6] == (6, 0, [], [], 0.0)


def test_distinguishes_license_families_by_version_and_terms(spark):
    expected = {
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-or-later"],
        "SPDX-License-Identifier: LGPL-2.1-only": ["lgpl-2.1"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "a Creative Commons Attribution 3.0 Unported License": ["cc-by"],
        "Creative Commons Attribution-NoDerivatives 4.0": ["cc-by-nd"],
        "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
        "the Eclipse Public License v. 2.0": ["epl-2"],
        "the Eclipse Public License": ["epl"],
    }
    rows = index_by_id(licenses.scan_licenses(corpus(spark, enumerate(expected))))
    assert {
        text: rows[doc_id].labels for doc_id, text in enumerate(expected)
    } == expected


def test_inverted_index_contains_rarest_words(spark):
    template = Template("house", "shared [under the house rules]")
    docs = corpus(
        spark, [(1, "under the sea"), (1, "under the sea"), (None, "The the house")]
    )
    idf = licenses.inverse_document_frequencies(docs, set(template.words))
    assert idf["rules"] > idf["house"] > idf["under"] > idf["the"] == 1
    assert list(licenses._postings([template], idf)) == ["rules", "house"]
    scanned_df = licenses.scan_licenses(docs, [template, Template("one-word", "[sea]")])
    assert [row.labels for row in scanned_df.collect()] == [
        ["one-word"],
        ["one-word"],
        [],
    ]


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        Template("vague", "no brackets here")


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(corpus(spark, [])).isEmpty()
