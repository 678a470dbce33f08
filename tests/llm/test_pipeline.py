"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotelake.sources.files import Location
from quotelake.sources.inputs import table_path
from tests.llm.corpus import documents_table, lowercase_ascii, generate_text

# Synthetic rows: an exact duplicate, a near duplicate, and null and empty texts.
INJECTED_TEXTS = {
    -5: generate_text(1, 200),
    -4: generate_text(1, 200).replace("a", "A"),
    -3: generate_text(1, 200) + " more",
    -2: None,
    -1: "",
}


@pytest.fixture(scope="module")
def stages(spark, samples, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the pipeline once and return the input documents, the labels and each stage's output."""
    input_dir = tmp_path_factory.mktemp("corpus")
    output_dir = tmp_path_factory.mktemp("stages")
    docs, labels = (
        pq.read_table(table_path(samples / "sf0.01", name))
        for name in ("documents", "labels")
    )
    injected = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in INJECTED_TEXTS.items()],
        docs.schema,
    )
    inputs = {
        "documents": pa.concat_tables([docs, injected, injected]),
        "labels": labels,
    }
    for name, table in inputs.items():
        pq.write_table(table, table_path(input_dir, name))
    with mock.patch.object(
        corpus_pipeline, "fresh_location", return_value=Location(spark, str(output_dir))
    ):
        corpus_pipeline.run(spark, str(input_dir))
    outputs = {
        name: pq.read_table(Path(output_dir, name))
        for name, _ in corpus_pipeline.STAGES
    }
    return {name: table.to_pylist() for name, table in (inputs | outputs).items()}


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_toxicity_stage_drops_toxic_documents_and_keeps_clean_ones(stages):
    retained_ids = ids(stages["toxicity"])
    clean, toxic = (
        [
            row["doc_id"] in retained_ids
            for row in stages["labels"]
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert sum(clean) >= 0.97 * len(clean) and sum(toxic) <= 0.15 * len(toxic)


def test_exact_dedup_keeps_max_id_and_near_dedup_keeps_min_id(stages):
    sorted_rows = sorted(stages["toxicity"], key=lambda row: row["doc_id"])
    assert ids(stages["exact_dedup"]) == Counter(
        {lowercase_ascii(row["text"]): row["doc_id"] for row in sorted_rows}.values()
    )
    assert ids(stages["near_dedup"]) < ids(stages["exact_dedup"])
    assert [
        sorted(set(INJECTED_TEXTS) & set(ids(stages[name])))
        for name in ("exact_dedup", "near_dedup")
    ] == [
        [-4, -3, -1],
        [-4, -1],
    ]


def test_mixing_resamples_deduplicated_rows_and_all_sampled_rows_are_encoded(
    stages, library_tokenizer
):
    id_counts = ids(stages["mixing"])
    assert set(id_counts) < set(ids(stages["near_dedup"])) and set(
        id_counts.values()
    ) == {1, 2, 3}
    assert (
        list(stages["mixing"][0]) == list(stages["documents"][0])
        and ids(stages["bpe_encoding"]) == id_counts
    )
    texts = {row["doc_id"]: row["text"] or "" for row in stages["documents"]}
    assert all(
        row["token_ids"] == library_tokenizer.encode(texts[row["doc_id"]]).ids
        for row in stages["bpe_encoding"]
    )


def test_every_stage_handles_empty_input_and_preserves_extra_columns(spark, corpus_dir):
    docs_df = documents_table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.collect() == [] and set(docs_df.columns) - set(
            result_df.columns
        ) <= {"text"}
