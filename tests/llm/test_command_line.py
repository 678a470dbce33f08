"""Tests for running corpus jobs from the command line."""

import pyarrow.parquet as pq
import pytest

from quotelake.llm.__main__ import main
from quotelake.sources.inputs import table_path


@pytest.mark.parametrize(
    ("job", "source", "key"),
    [
        ("close_fingerprints", "documents", "doc_id"),
        ("training_windows", "conversations", "conv_id"),
    ],
)
def test_job_output_covers_all_source_keys(
    spark, corpus_dir, tmp_path, job, source, key
):
    main([job, corpus_dir, "--output", str(tmp_path / "result")])
    output_keys, source_keys = (
        pq.read_table(path)[key]
        for path in (tmp_path / "result", table_path(corpus_dir, source))
    )
    assert set(output_keys.to_pylist()) == set(source_keys.to_pylist())
