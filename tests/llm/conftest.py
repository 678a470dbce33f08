"""Shared fixtures for the sample corpus and tokenizers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotelake.llm.bpe import BytePairCodec
from quotelake.llm.inputs import CORPUS_SCHEMAS, resolve_tokenizer_file
from quotelake.sources.inputs import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS

# These are fake credentials for testing.
_TEXT_WITH_SECRETS = (
    "é Token='0123456789abcdef0' AKIAMADEUPMADEUP42 AKIASHORT user=ann passwd: short"
)

_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -index, "text": text}
        for index, text in enumerate([*EDGE_CASE_TEXTS[:-1], _TEXT_WITH_SECRETS], 1)
    ],
    "pages": [
        {"page_id": -index, "html": text}
        for index, text in enumerate(2 * EDGE_CASE_TEXTS[:-1], 1)
    ],
}


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample corpus plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in CORPUS_SCHEMAS:
        sample_table = pq.read_table(table_path(samples / "sf0.001", name))
        edge_case_table = pa.Table.from_pylist(
            _EDGE_CASE_ROWS.get(name, []), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            table_path(output_dir, name),
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_texts(corpus_dir) -> dict[int, str]:
    """Return the sample corpus texts keyed by document ID, with nulls replaced by empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(table_path(corpus_dir, "documents")).to_pylist()
    }


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(resolve_tokenizer_file())


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_file())
