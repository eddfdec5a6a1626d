"""Small synthetic corpora for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tallymill.sources.memory import from_records

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row score ids line position removed node seed words label terms fingerprint n_tokens".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "?!...",
    "It's  what they'll  say,\tisn't it?  \n\n  'Tis ''s  ",
    "naïve café Ünïcödé ΣΊΣΥΦΟΣ 中文文本 😀😀 é no break wide　　gap \x00 \x1c \x85 end",
    "before<|endoftext|> after <|endoftext|><|endoftext|> <|endof",
    "a" * 5001,
    "again " * 300,
]


def generate_words(seed, n_words, vocab_size=5000):
    """Generate random words, including some stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(("the", "a", "of", "and"))
            if rng.random() < 0.2
            else f"w{rng.randrange(vocab_size)}"
        )
        for _ in range(n_words)
    ]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(10**9)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with edge-case and very long texts, and null, negative, max and duplicate IDs."""
    duplicate_text = " ".join(generate_words("twice", 60))
    other_text = " ".join(generate_words("other", 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, " ".join(generate_words("long", 60_000))),
        (9101, duplicate_text),
        (9101, duplicate_text),
        (9101, other_text),
        (9102, other_text),
        (None, " ".join(generate_words("nameless", 40))),
        (None, duplicate_text),
        (None, None),
        (-5, " ".join(generate_words("negative", 30))),
        (2**63 - 1, " ".join(generate_words("negative", 30))),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame of ``(doc_id, text[, source])`` rows, adding ``n_chars`` and columns with conflicting names."""
    rows = [(row[0], row[1], row[2] if len(row) > 2 else None) for row in rows]
    docs = from_records(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(partitions)
    extra_columns = {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns({"n_chars": F.length("text").cast("long"), **extra_columns})


def sort_rows(rows):
    """Sort rows deterministically, for comparing tables that contain nulls and duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def uses_python_workers(df):
    """Return whether the physical plan of ``df`` requires Python workers on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
