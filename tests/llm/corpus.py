"""Small test corpora with injected edge cases. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMNS = (
    "shard",
    "score",
    "n_words",
    "others",
    "digest",
    "length",
    "key",
    "part",
    "a.b",
)

Row = tuple[int | None, str | None]


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def generate_edge_case_rows(seed: int = 1) -> list[Row]:
    """Generate exact and near duplicates, shared passages, nulls, unusual whitespace and long text."""
    rng = Random(seed)
    passage = random_text(rng, 60)
    base_text = random_text(rng, 120)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one",
        "a b c d",
        "a  B\tc\x0bd",
        "a b c d e",
    ]
    texts += [
        "é É ß 😀 " * 9,
        "no\u00a0break " * 25,
        "x" * 70_000,
        "la " * 300,
        "a b " * 40,
    ]
    texts += [
        "\x00 nul\x00",
        "<|endoftext|>  it's\n\n 12 <|endoftext|>",
        random_text(rng, 30_000),
    ]
    texts += [base_text] * 12 + [base_text.upper(), base_text.replace(" ", "\r\n")]
    texts += [mutate_text(rng, base_text, rng.randrange(1, 7)) for _ in range(25)]
    texts += [
        f"{random_text(rng, n)} {passage} {random_text(rng, n // 2)}"
        for n in range(0, 60, 3)
    ]
    texts += [
        " ".join(passage.split()[5 : 5 + num_words]) for num_words in (19, 20, 21)
    ]
    texts += [random_text(rng, rng.randrange(200)) for _ in range(30)]
    rng.shuffle(texts)
    ids = [-(2**63), 2**63 - 2, *rng.sample(range(-500, 500), len(texts) - 2)]
    return list(zip(ids, texts))


def with_duplicate_and_null_ids(rows: list[Row]) -> list[Row]:
    """Return ``rows`` followed by some duplicate rows and some copies with a null ID."""
    return rows + rows[5:25] + [(None, text) for _, text in rows[25:35]]


def documents(spark: SparkSession, rows: list[Row], **columns: pa.Array) -> DataFrame:
    """Build a three-partition DataFrame, adding columns whose names conflict with the operators'."""
    ids, texts = zip(*rows) if rows else ((), ())
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    } | columns
    return with_conflicting_columns(spark.createDataFrame(pa.table(data))).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
