"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.inputs import CORPUS_SCHEMAS
from quotelake.sources.inputs import table_path
from tests.builders import table

# Column names that the operators use internally.
CLASHING_NAMES = "doc id row key size kept score copies count section group text_hash fingerprint _salt _place".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdefgiklmnoprstuéü", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


LONG_TEXT = generate_text(-1, 160_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "oNE",
    "É",
    "é",
    "a\u00a0b \x00 😀\u2028 日本語",
    "x" * 5_000,
    LONG_TEXT,
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def documents_table(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create documents from (id, text) or (id, text, source) tuples, with extra columns to test name collisions."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs_df = table(
        spark, "doc_id bigint, text string, source string", rows_with_source
    )
    return with_clashing_columns(docs_df.repartition(num_partitions))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(query).to_arrow_table()
