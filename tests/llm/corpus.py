"""Small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "key",
        "count",
        "kept",
        "keep_id",
        "digest",
        "shard",
        "slot",
        "start",
        "length",
    ),
    *("anchor", "bucket", "block", "copies", "class_id", "score", "n_words"),
    *("row", "offset", "_key"),
)


def random_text(seed, num_words):
    """Generate a text of random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\u00a0break\u2003space \x00 \U0001f600 漢字 \x1c\x85 end",
    "a" * 3000,
    "tick tock " * 400,
    random_text("very long", 30_000),
]


def make_corpus(spark, texts, sources=("web", "books", None)):
    """Build a multi-partition corpus with ``CONFLICTING_COLUMNS`` from an ID-to-text mapping."""
    rows = [
        (doc_id, text, sources[doc_id % len(sources)]) for doc_id, text in texts.items()
    ]
    return documents(spark, rows)


def documents(spark, rows):
    """Build a document DataFrame from ``(doc_id, text, source)`` rows."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return (
        df.coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .cache()
    )


def assign_ids(texts):
    """Key the texts by sparse random IDs, including negative and very large values."""
    ids = random.Random(0).sample(range(-(2**20), 2**20), len(texts))
    return {doc_id * 2**30 + 1: text for doc_id, text in zip(ids, texts)}
