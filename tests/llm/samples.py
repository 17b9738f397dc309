"""Small test corpora. All words, names and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "x",
    "İSTANBUL ǅ ΣΑΣ Straße\u00a0no\u2003break\u0085next\x1cfile\x00nul",
    "日本語の文です。😀👩‍👩‍👧 e\u0301 \u0301x\r\nline\r\n\r\nline\r\n",
    "it's  I'LL   we've\n\n  <|endoftext|> 1234567 ²½ ",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    tokens = [
        f"w{rng.randrange(vocab_size)}{'.' * (index % 9 == 8)}"
        for index in range(num_words)
    ]
    return " ".join(tokens).rstrip(".") + "."


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words) - 1), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dicts indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row.pop(key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def stored(
    folder: str, table: str = "documents", key: str = "doc_id", value: str = "text"
) -> dict:
    return {
        row[key]: row[value]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }
