"""Data directory fixtures for the corpus query tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS, make_prose

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Extend sf0.001 with edge-case and very long texts, nulls, duplicates, source skew and clashing column names."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    rng = random.Random(0)
    table = pq.read_table(source_dir / "documents.parquet")
    rows = table.to_pylist()
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(rng, 20_000),
        *[rows[1]["text"]] * 100,
    ]
    rows += [
        {"doc_id": 2**40 - i, "text": text, "source": "hot"}
        for i, text in enumerate(extra_texts)
    ]
    for column in ("text", "lang", "source", "n_chars"):
        for row in rng.sample(rows[2:200], 4):
            row[column] = None
    edge_case_table = pa.Table.from_pylist(rng.sample(rows, len(rows)), table.schema)
    for name in CLASHING_COLUMNS:
        edge_case_table = edge_case_table.append_column(
            name, pa.repeat("extra", len(rows))
        )
    pq.write_table(edge_case_table, output_dir / "documents.parquet")
    for name in TABLES[1:]:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_texts(odd_corpus):
    """Return the texts of the edge-case corpus, keyed by doc_id."""
    table = pq.read_table(f"{odd_corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def empty_corpus(odd_corpus, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{odd_corpus}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
