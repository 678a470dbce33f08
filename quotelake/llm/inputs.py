"""Read corpus tables from a data directory and resolve tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.inputs import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def resolve_tokenizer_file(
    filename: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the file's path in `tokenizer_dir` (default: `$TOKENIZER_DIR`). Only the driver needs access to it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
