"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result
is checkpointed as Parquet on shared storage, so losing an executor recomputes at most part of one
stage. All stages except the last preserve their input columns, including extra ones, and every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.bpe import BytePairCodec, with_token_ids
from quotelake.llm.exact_dedup import drop_exact_duplicates
from quotelake.llm.inputs import read_corpus, resolve_tokenizer_file
from quotelake.llm.mixing import mix_sources
from quotelake.llm.near_dedup import drop_near_duplicates
from quotelake.llm.queries import (
    TOXICITY_THRESHOLD,
    TRAINING_MIX,
    train_toxicity_scorer,
)
from quotelake.llm.toxicity import drop_toxic
from quotelake.sources.files import fresh_location


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_scorer(spark, docs, sf_dir), TOXICITY_THRESHOLD
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text counts as empty; null-id rows are kept."""
    return drop_exact_duplicates(docs, keep_largest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Copies keep their id; the null source is weighted last."""
    return mix_sources(docs, TRAINING_MIX)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with round-trip-verified `token_ids` and their count `n_tokens`. Null text has no tokens."""
    encoded_df = with_token_ids(
        docs, BytePairCodec.from_file(resolve_tokenizer_file()), verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    staging_dir = fresh_location(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = (staging_dir / name).path
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
