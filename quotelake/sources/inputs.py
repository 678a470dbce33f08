"""Readers for the input tables in a data directory. Each is stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.sources.files import Location

INPUT_SCHEMAS = {
    "poll_responses": schemas.POLL_RESPONSES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "lake_objects": schemas.LAKE_OBJECTS,
    "raw_quotes": schemas.RAW_QUOTES,
    "load_cursors": schemas.LOAD_CURSORS,
    "watchlist": schemas.WATCHLIST,
    "exchange_calendar": schemas.EXCHANGE_CALENDAR,
}

# Session config key and default for the maximum bytes that a file stream reads per micro-batch.
BATCH_BYTES_SETTING = ("spark.quotelake.stream.batchBytes", str(64 << 30))


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_files(spark: SparkSession, schema: str, pattern: str) -> DataFrame:
    """Stream the Parquet files matching a glob pattern, processing any backlog in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", spark.conf.get(*BATCH_BYTES_SETTING))
        .parquet(pattern)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Neither its files nor their rows are guaranteed to be in offset order."""
    if not Location(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(f"there is no table {table_path(data_dir, name)}")
    # A file stream treats a plain path as a directory, whereas a glob can also match a single file.
    return stream_files(spark, INPUT_SCHEMAS[name], table_path(data_dir, f"{{{name}}}"))
