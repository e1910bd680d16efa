"""Shared corpus fixtures for the tests in this package."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.support import InputTables, make_arrow_table
from tickertone.llm.storage import temporary_tables

FULL_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA | {
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


@pytest.fixture(scope="session")
def corpus(open_tables, tmp_path_factory):
    """Return the smallest sample's documents and benchmark, plus edge-case texts and one very long text."""
    sample = open_tables("sf0.001")
    folder = tmp_path_factory.mktemp("corpus")
    long_text = " ".join(
        " ".join(reversed(row["text"].split())) for row in sample["documents"][:60]
    )
    extra_docs = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text], 1)
    ]
    pq.write_table(
        make_arrow_table(FULL_DOCUMENT_SCHEMA, sample["documents"] + extra_docs),
        folder / "documents.parquet",
    )
    items = make_arrow_table(
        {"item_id": "bigint", "text": "string"}, sample["benchmark"]
    )
    pq.write_table(items, folder / "benchmark.parquet")
    return InputTables(folder)


@pytest.fixture
def keep(spark):
    with temporary_tables(spark) as materialize:
        yield materialize
