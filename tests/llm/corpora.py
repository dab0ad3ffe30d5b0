"""Small synthetic test corpora and a pure-Python reference implementation of word tokenization."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

LONG_TEXT = " ".join(f"long{i}" for i in range(30_000))

# Null, empty, blank, very long and non-ASCII texts, the same text under two ids, a duplicate row, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, LONG_TEXT),
    (5, "x" * 70_000),
    (
        6,
        "Ünï 😀 ΑΣ é nul\x00byte joined\nSecond line of the sixth text, which is past fifty bytes.",
    ),
    (
        7,
        "the same words stand in two documents, and they are more than fifty bytes long",
    ),
    (
        8,
        "the same words stand in two documents, and they are more than fifty bytes long",
    ),
    (-9, "this row was delivered twice, and it too is more than fifty bytes long"),
    (-9, "this row was delivered twice, and it too is more than fifty bytes long"),
    (None, "a row without an id"),
]
EDGE_CASE_DOCS = [row for row in EDGE_CASE_ROWS if row[0] is not None]

# Reuses an id from ``EDGE_CASE_ROWS`` with a different text.
DUPLICATE_ID_ROW = (4, "a shorter text that sorts first")

CONFLICTING_COLUMN_NAMES = (
    "anchor block count digest key label line_no lines n_lines n_shingles n_tokens n_words pivot range row score "
    "shard size slot spans start staying word dotted.name"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with null metadata and extra columns that collide with operator-generated names."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    return docs.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def generate_text(
    rng: random.Random, n_words: int, vocabulary: int = 300, language: str = "w"
) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    ranks = rng.choices(
        range(vocabulary), [1 / (rank + 1) for rank in range(vocabulary)], k=n_words
    )
    return " ".join(f"{language}{rank}" for rank in ranks)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def assign_shuffled_ids(rng: random.Random, texts: list[str]) -> list[tuple[int, str]]:
    """Pair each text with a unique random id."""
    return list(zip(rng.sample(range(10 * len(texts)), len(texts)), texts, strict=True))
