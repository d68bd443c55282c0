"""License detection with a positional index of rare words, using only native Spark expressions.

The first pass computes the document frequency of every template word. For each template, the index
then stores the two words of its first key phrase with the highest inverse document frequency (IDF),
along with their offsets. The second pass processes each row independently:

1. Find the positions of the indexed words. Most documents contain none.
2. Shift each posting by its offset and intersect the postings of the two words, leaving the
   positions where both occur at the expected distance.
3. Verify that the first key phrase matches exactly at that position and that the others occur
   nearby. A longer phrase takes precedence over its prefix, such as `MIT-0` over `MIT`, but matches
   of base templates are never suppressed.

The index is embedded in the query plan, and its size depends only on the templates. Texts are never
shuffled, and every occurrence of a template is found regardless of the word frequencies.

A null text is treated as empty: it has no words, no matches and a score of 0. Overlapping and
repeated notices are all reported. Each row is scanned in full, regardless of text length. Empty
input produces empty output.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from waitscope.llm.columns import ascii_lower, doc_id, text_or_empty
from waitscope.llm.license_templates import (
    BASE_TEMPLATES,
    LICENSE_WORD_PATTERN,
    TEMPLATES,
    Template,
)

# Number of words added to the template length when searching for the remaining key phrases.
SLACK_WORDS = 12

_POSTINGS = "map<string, array<struct<rank: int, template: int, offset: bigint>>>"
_NOTICES = (
    "array<struct<label: string, lead: array<string>, lead_in: int, further: array<string>, "
    "longer: array<string>, words: array<struct<word: string, weight: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    idf: dict[str, float] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `matches`, `labels` and `score` for each document.

    Each match has a `start` (the zero-based word position of its first key phrase), a `template`
    index, a `label` and a `score` (the IDF-weighted fraction of the notice's words found at their
    expected positions). A document's score is its highest match score.

    Pass `idf` to skip the first pass. The `inverse_document_frequencies` of the template words can
    come from any corpus, since they affect the scores but never which matches are found.
    """
    idf = idf or inverse_document_frequencies(
        docs, {word for t in templates for word in t.words}
    )
    postings = _postings(templates, idf)
    words = col("words")
    notices = _json_literal(
        [_template_to_dict(t, templates, idf) for t in templates], _NOTICES
    )

    def is_valid_match(candidate: Column) -> Column:
        notice = notices[candidate.template]
        nearby_words = F.slice(
            words, candidate.start + 1, size(notice.words) + SLACK_WORDS
        )
        passage = concat_ws(" ", lit(""), nearby_words, lit(""))
        has_anchor = (
            F.slice(words, candidate.start + 1, size(notice.lead)) == notice.lead
        )
        has_longer_match = exists(
            notice.longer, lambda phrase: passage.startswith(phrase)
        )
        return (
            has_anchor
            & ~has_longer_match
            & forall(notice.further, lambda phrase: passage.contains(phrase))
        )

    def with_label_and_score(candidate: Column) -> Column:
        notice = notices[candidate.template]
        notice_start = candidate.start - notice.lead_in
        matched = F.filter(
            notice.words, lambda term, i: get(words, notice_start + i) == term.word
        )
        score = _total_weight(matched) / _total_weight(notice.words)
        return candidate.withField("label", notice.label).withField("score", score)

    candidates = _find_candidate_matches(col("votes"), len(templates))
    return (
        docs.select(doc_id(), _tokenize_text().alias("words"))
        .withColumn("votes", _compute_votes(words, postings, len(templates)))
        .select(
            "doc_id",
            size(words).cast("bigint").alias("n_words"),
            transform(F.filter(candidates, is_valid_match), with_label_and_score).alias(
                "matches"
            ),
        )
        .withColumn("labels", match_labels(col("matches")))
        .withColumn("score", coalesce(array_max("matches.score"), lit(0.0)))
    )


def match_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of an array of matches."""
    return sort_array(array_distinct(matches.label))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    doc_terms = array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(sorted(vocabulary)))
    )
    # Append an empty-string sentinel to every document, so its count is the number of documents.
    terms = docs.select(explode(array_append(doc_terms, "")).alias("word"))
    counts = dict(terms.groupBy("word").count().collect())
    return {
        w: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0)))
        for w in vocabulary
    }


def _tokenize_text() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(LICENSE_WORD_PATTERN), 0
    )


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _postings(
    templates: Sequence[Template], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Index templates by the two rarest words (ranks 0 and 1) of their first key phrase."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        anchor = template.key_phrases[0]
        rarest = sorted(range(len(anchor)), key=lambda offset: -idf[anchor[offset]])[:2]
        for rank, offset in enumerate([rarest[0], rarest[-1]]):
            postings[anchor[offset]].append(
                {"rank": rank, "template": template_id, "offset": offset}
            )
    return postings


def _template_to_dict(
    template: Template, templates: Sequence[Template], idf: dict[str, float]
) -> dict:
    anchor, *remaining_phrases = template.key_phrases
    competing = (
        [] if template in BASE_TEMPLATES else [other.key_phrases for other in templates]
    )
    longer = [
        first
        for first, *rest in competing
        if not rest and first != anchor == first[: len(anchor)]
    ]
    return {
        "label": template.label,
        "lead": anchor,
        "lead_in": template.lead_in,
        "further": [f" {' '.join(phrase)} " for phrase in remaining_phrases],
        "longer": [f" {' '.join(phrase)} " for phrase in longer],
        "words": [{"word": word, "weight": idf[word]} for word in template.words],
    }


def _compute_votes(
    words: Column, postings: dict[str, list[dict]], template_count: int
) -> Column:
    """Emit a vote per posting of each indexed word: its rank and its encoded start and template."""
    index = _json_literal(postings, _POSTINGS)
    positions = transform(words, lambda word, pos: when(word.isin(list(postings)), pos))

    def get_votes(pos: Column) -> Column:
        return transform(
            index[words[pos]],
            lambda posting: struct(
                posting["rank"].alias("rank"),
                ((pos - posting.offset) * template_count + posting.template).alias(
                    "code"
                ),
            ),
        )

    return flatten(
        transform(F.filter(positions, lambda pos: pos.isNotNull()), get_votes)
    )


def _find_candidate_matches(votes: Column, template_count: int) -> Column:
    """Return each (`start`, `template`) with votes from both indexed words, ordered by position."""

    def get_codes(rank: int) -> Column:
        return F.filter(
            votes, lambda vote: (vote["rank"] == rank) & (vote.code >= 0)
        ).code

    def decode(code: Column) -> Column:
        start = floor(code / template_count)
        template = code % template_count
        return struct(
            start.cast("int").alias("start"), template.cast("int").alias("template")
        )

    return transform(sort_array(array_intersect(get_codes(0), get_codes(1))), decode)


def _total_weight(notice_words: Column) -> Column:
    return aggregate(notice_words, lit(0.0), lambda total, word: total + word.weight)
