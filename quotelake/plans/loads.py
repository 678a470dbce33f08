"""Jobs that incrementally load lake objects into the raw table, using a cursor per symbol."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_midnight
from quotelake.operators.joins import lookup
from quotelake.operators.loading import (
    classify_cursor_changes,
    summarize_new_objects,
    add_key_metadata,
    filter_new_objects,
)
from quotelake.plans.common import read_loader_inputs, read_raw_quotes
from quotelake.schemas import QUOTE_TYPES
from quotelake.sources.files import fresh_location
from quotelake.sources.inputs import read_table
from quotelake.sources.objects import Bucket
from quotelake.warehouse.loader import Loader

# UTC cutoff dates for the intermediate loads when replaying the lake's history.
LOAD_DATES = (date(2025, 3, 8), date(2025, 3, 12))


def new_data_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new object count and high-water mark per watchlist symbol, and whether the models need to run."""
    return summarize_new_objects(*read_loader_inputs(spark, data_dir))


def load_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load objects newer than each watchlist symbol's cursor and return the appended raw rows."""
    return (
        _run_initial_load(spark, data_dir).raw.read().select("object_key", *QUOTE_TYPES)
    )


def load_from_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake to a bucket with one file per quote, then load it, reading only files newer than each cursor.

    Returns each watchlist symbol's new objects, their load status and the symbol's cursor after the load.
    """
    objects, watchlist, cursors = read_loader_inputs(spark, data_dir)
    root = fresh_location(spark)
    bucket = Bucket(root / "bucket")
    loader = Loader(root)
    bucket.write(objects)
    loader.adopt(cursors)
    listing = bucket.listing(watchlist)
    loader.load(listing, watchlist, opener=bucket.with_body)

    appended_rows = loader.raw.read().selectExpr(
        "folder AS symbol", "object_key", "true AS loaded", "c", "t"
    )
    return (
        filter_new_objects(listing, watchlist, cursors)
        .selectExpr("folder AS symbol", "object_key", "object_time", "body_bytes")
        .join(appended_rows, ["symbol", "object_key"], "left")
        .fillna({"loaded": False})
        .transform(
            lookup,
            loader.cursors.read().toDF("symbol", "cursor_after"),
            ["symbol"],
            "object_key",
            "left",
        )
    )


def advance_load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new objects and return each cursor's value before and after the load."""
    return classify_cursor_changes(
        read_table(spark, data_dir, "load_cursors"),
        _run_initial_load(spark, data_dir).cursors.read(),
    )


def load_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = LOAD_DATES,
    stopped_run: int = 2,
) -> DataFrame:
    """A recovery drill: load the lake as it grew, with one run stopping between its append and its cursor update.

    Returns each loaded object with the run that loaded it. None may be missing or there twice.
    """
    objects, watchlist, cursors = read_loader_inputs(spark, data_dir)
    root = fresh_location(spark)
    Loader(root).adopt(cursors)
    snapshots = [
        *(
            objects.filter(F.col("modified_at") < utc_midnight(load_date))
            for load_date in load_dates
        ),
        objects,
    ]
    for run_id, snapshot in enumerate(snapshots, 1):
        if run_id == stopped_run:
            Loader(root).append(snapshot, watchlist, run_id)
        Loader(root).load(snapshot, watchlist, run_id)
    loaded_rows = add_key_metadata(Loader(root).raw.read())
    return loaded_rows.selectExpr(
        "object_key",
        "folder AS symbol",
        "object_time",
        "CAST(batch AS INT) AS load_run",
    )


def backfill_missed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the raw table with late-arriving objects skipped by a cursor and objects lost on insert."""
    objects, watchlist, cursors = read_loader_inputs(spark, data_dir)
    loader = Loader(fresh_location(spark))
    loader.adopt(cursors, read_raw_quotes(spark, data_dir))
    backfilled_rows = loader.raw.read([loader.backfill(objects, watchlist).run])
    return backfilled_rows.select("object_key", "symbol", "fetched_at", "t", "c")


def _run_initial_load(spark: SparkSession, data_dir: str) -> Loader:
    objects, watchlist, cursors = read_loader_inputs(spark, data_dir)
    loader = Loader(fresh_location(spark))
    loader.adopt(cursors)
    loader.load(objects, watchlist)
    return loader
