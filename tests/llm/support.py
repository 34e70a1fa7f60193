"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from segmill.runtime import create_local_df
from tests.support import read_arrow

SYLLABLES = "ka lo mi ren tu sa vel dor in ep ul ost é ñu".split()

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score label start size ids words key weight tile digest bucket listed_id chosen count sequence_id".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def lower_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())


def make_corpus(spark, texts, partitions=3):
    """Build a corpus DataFrame from ``(doc_id, text)`` pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"IF(length(text) > 3, 'x', NULL) AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
        ),
    )


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\n\x0b\x0c\r"),
    (1003, "Word"),
    (1004, "word"),
    (1005, "ÀB\u00a0c \x00 d\u2003e 漢字 🙂 İ K e\u0301 ^ <|endoftext|> it's 1,5."),
    (1006, generate_text("long", 30_000)),
    (1007, "z" * 3000),
    (1008, generate_text("twice", 120)),
    (1008, generate_text("twice", 120)),
    (1009, "a lesser text"),
    (1009, "the greater text"),
    (1009, None),
    (None, generate_text("twice", 120)),
    (-(2**63), "first of all"),
    (2**63 - 1, "last of all"),
]


def make_edge_case_corpus(spark, texts=()):
    """Return a corpus of ``texts`` plus edge-case rows and conflicting columns, and the expected text per ID."""
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    documents = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    return with_conflicting_columns(make_corpus(spark, rows)), documents


def load_document_texts(tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_arrow(tables, "documents").to_pylist()
        )
    )


def collect_by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
