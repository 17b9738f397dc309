import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

TABLES = ("documents", "benchmark", "pages", "conversations")


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest sample tables, adding each edge-case text twice and one long text to the documents."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        if name == "documents":
            texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]
            rows = [
                {"doc_id": (index - 7) * 10**15 - 5, "text": text}
                for index, text in enumerate(texts)
            ]
            table = pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{small_tables}/{name}.parquet")[:0],
            folder / f"{name}.parquet",
        )
    return str(folder)
