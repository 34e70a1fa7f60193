"""Detect licence notices with a positional index of their rarest words, using only DataFrame functions.

The first pass computes the document frequency of each template word. Every template is then indexed by
the words with the highest inverse document frequency (IDF) in its rarest key phrase. The second pass looks
up those words in the documents that contain all of them. Where a template's postings all imply the same
start position, its key phrases are verified. Key phrases are required, so indexing only rare words misses no match.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    broadcast,
    collect_list,
    count,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from segmill.llm.corpus import ascii_lower, prepare_documents, filter_ids
from segmill.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES, Template
from segmill.sources.scratch import materialize

# A word in lower-cased text: digits, a-z and any non-ASCII character. Java matches the negated form ten times slower.
WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"

MAX_TEMPLATE_WORDS = 2**17

_INDEXED_WORDS = 3

# Maximum distance, in words, of a key phrase from its position in the template. Allows for reworded notices.
_MAX_WORD_DRIFT = 12

_POSTING_SCHEMA = """word string, template int, label string, lead int, in_phrase int, posted int, size int,
    phrase array<string>, others array<struct<phrase: string, size: int, shift: int>>, weights map<string, double>"""


def scan_licenses(
    df: DataFrame, templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES
) -> DataFrame:
    """Return ``n_words`` and ``matches`` for each ``doc_id``, with matches sorted by position and then template.

    Each match has ``first_word``, the zero-based position of the indexed key phrase; ``template``, an
    index into ``templates``; its ``label``; and a ``score`` from 0 to 1, the IDF-weighted fraction of
    the template's words found near that position.

    A null or empty text has no words and no matches. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and an empty corpus returns no rows.
    """
    if (
        not 0
        < sum(len(_tokenize(template.text)) for template in templates)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"the templates are broadcast, and must have from 1 to {MAX_TEMPLATE_WORDS:,} words"
        )
    docs = prepare_documents(df)
    words = regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0).alias("words")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    matched_words = array_intersect(
        "words", _typed_literal(vocabulary, "array<string>")
    ).alias("held")
    summary = docs.select("doc_id", words).select(
        "doc_id", F.size("words").alias("n_words"), matched_words
    )
    summary = materialize(summary, "licence-words")
    doc_freqs = dict(
        summary.select(explode("held").alias("word")).groupBy("word").count().collect()
    )
    n_docs = summary.count()
    idf = {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }
    postings = [
        posting
        for i, template in enumerate(templates)
        for posting in _build_postings(i, template, idf)
    ]
    required = [
        [p["word"] for p in group]
        for _, group in groupby(postings, lambda posting: posting["template"])
    ]
    candidates = summary.filter(
        exists(
            _typed_literal(required, "array<array<string>>"),
            lambda x: F.size(array_except(x, "held")) == 0,
        )
    )
    matches = _find_matches(
        filter_ids(docs, candidates, "semi").select("doc_id", words), postings
    )
    return summary.join(matches, "doc_id", "left").selectExpr(
        "doc_id",
        "CAST(n_words AS BIGINT) AS n_words",
        "ifnull(matches, array()) AS matches",
    )


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_postings(
    template_id: int, template: Template, idf: Mapping[str, float]
) -> Iterator[dict]:
    """Build a template's index postings. ``lead`` is the number of template words before the indexed phrase."""
    words = _tokenize(template.text)
    phrases = [_tokenize(phrase) for phrase in template.key_phrases] or [words]
    phrases.sort(
        key=lambda phrase: -max((idf.get(word, 0) for word in phrase), default=0)
    )
    offsets = [
        next(
            (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), None
        )
        for phrase in phrases
    ]
    if None in offsets or not all(phrases):
        raise ValueError(
            f"a key phrase of {template.label!r} is empty or not in its text"
        )
    rarest_words = sorted(enumerate(phrases[0]), key=lambda entry: -idf[entry[1]])[
        :_INDEXED_WORDS
    ]
    common_fields = {
        "template": template_id,
        "label": template.label,
        "lead": offsets[0],
        "posted": len(rarest_words),
        "size": len(words),
        "phrase": phrases[0],
        "others": [
            {
                "phrase": " ".join(phrase),
                "size": len(phrase),
                "shift": offset - offsets[0],
            }
            for phrase, offset in zip(phrases[1:], offsets[1:])
        ],
        "weights": {word: idf[word] for word in words},
    }
    return (
        {"word": word, "in_phrase": pos} | common_fields for pos, word in rarest_words
    )


def _find_matches(docs: DataFrame, postings: list[dict]) -> DataFrame:
    index = docs.sparkSession.range(1).select(
        inline(_typed_literal(postings, f"array<struct<{_POSTING_SCHEMA}>>"))
    )
    terms = sorted({posting["word"] for posting in postings})
    radius = max(posting["size"] for posting in postings) + _MAX_WORD_DRIFT

    def build_hit(word: Column, pos: Column) -> Column:
        start = greatest(pos - radius, lit(0))
        context = F.slice("words", start + 1, 2 * radius + 1).alias("context")
        return when(
            word.isin(terms),
            struct(word.alias("word"), pos.alias("at"), start.alias("first"), context),
        )

    hits = docs.select("doc_id", inline(array_compact(transform("words", build_hit))))
    phrase_window = _context_slice_sql(
        f"other.shift - {_MAX_WORD_DRIFT}", f"other.size + {2 * _MAX_WORD_DRIFT}"
    )
    phrases_match = f"""{_context_slice_sql("0", "size(phrase)")} = phrase
        AND forall(others, other -> contains(concat_ws(' ', '', {phrase_window}, ''), concat(' ', other.phrase, ' ')))"""
    matched_words = f"array_intersect(map_keys(weights), {_context_slice_sql(f'-lead - {_MAX_WORD_DRIFT}', f'size + {2 * _MAX_WORD_DRIFT}')})"
    score = f"""aggregate({matched_words}, 0D, (total, known) -> total + weights[known])
        / aggregate(map_values(weights), 0D, (total, weight) -> total + weight)"""
    return (
        hits.join(broadcast(index), "word")
        .groupBy(
            "doc_id",
            expr("at - in_phrase AS first_word"),
            "template",
            "label",
            "posted",
        )
        .agg(
            count("*").alias("agreeing"),
            expr(f"max(IF({phrases_match}, {score}, NULL)) AS score"),
        )
        .filter("agreeing = posted AND score IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct("first_word", "template", "label", "score"))
            ).alias("matches")
        )
    )


def _context_slice_sql(offset: str, size: str) -> str:
    """Return SQL for ``size`` words of a hit's context, from ``offset`` words after the start of the indexed phrase."""
    start = f"(at - in_phrase - first + {offset})"
    return f"slice(context, greatest({start}, 0) + 1, greatest({size} + least({start}, 0), 0))"
