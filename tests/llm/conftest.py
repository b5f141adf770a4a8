import os
from collections.abc import Callable

import duckdb
import pytest

from chargelens.llm.pieces import Vocabulary, load_vocabulary
from chargelens.sources.tables import get_table_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model.",
            pytrace=False,
        )
    return load_vocabulary()


@pytest.fixture(scope="session")
def sample_sql(sample_dir: str) -> Callable[[str], list[dict]]:
    """Return a function that runs DuckDB SQL against the sample corpus tables."""

    def run_query(statement: str) -> list[dict]:
        with duckdb.connect() as conn:
            for name in ("documents", "labels", "embeddings", "pages"):
                conn.read_parquet(get_table_path(sample_dir, name)).create_view(name)
            return conn.sql(statement).to_arrow_table().to_pylist()

    return run_query
