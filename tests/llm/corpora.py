"""Helpers for building small synthetic test corpora."""

import random
import zlib

from convolytics.llm.inputs import CORPUS_TABLES
from convolytics.sources.tables import create_literal_df
from tests.building import read_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "a b c",
    "É é x\x00y",
    "😀" * 60,
    "ab " * 90,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "shard",
    "score",
    "host",
    "keep",
    "held_out",
    "topic",
    "carry",
    "row",
    "copy",
    "count",
)


def prose(seed, length):
    """Generate random words; different seeds produce no shared passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(length)
    ]


def replace_random_words(words, seed, num_edits):
    """Replace ``num_edits`` random words with unique tokens and return the joined text."""
    edited = list(words)
    for index in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}x{index}"
    return " ".join(edited)


def table(spark, name, rows):
    return create_literal_df(spark, rows, CORPUS_TABLES[name])


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def make_corpus(spark, texts, *extra_docs):
    """Build documents from an id-to-text mapping and extra ``(id, text)`` pairs, adding conflicting columns."""
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), *extra_docs]
    ]
    return with_conflicting_columns(table(spark, "documents", rows))


def read_sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def assign_fold(doc_id, count):
    return zlib.crc32(str(doc_id).encode()) % count
