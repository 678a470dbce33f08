"""Lake maintenance jobs: inventory, quarantine, schema drift detection and compaction."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import inventory
from quotelake.operators.loading import add_key_metadata
from quotelake.schemas import LAKE_OBJECTS
from quotelake.session import repartition_if_small
from quotelake.sources.files import fresh_location
from quotelake.sources.inputs import read_table
from quotelake.sources.lake import Archive
from quotelake.sources.tables import Table


def lake_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, total bytes and range of object key timestamps for each symbol folder."""
    return inventory.folder_listing(read_table(spark, data_dir, "lake_objects"))


def lake_object_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's folder, key timestamp and the delay in seconds from that timestamp to its write.

    A late-arriving object may be skipped if its load cursor has already advanced past it.
    """
    return add_key_metadata(read_table(spark, data_dir, "lake_objects")).selectExpr(
        "object_key",
        "folder",
        "object_time",
        "unix_seconds(modified_at) - object_time AS landing_delay",
    )


def quarantine_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy objects that can never be loaded to a quarantine table and return them with the rejection reason."""
    objects, watchlist = (
        read_table(spark, data_dir, name) for name in ("lake_objects", "watchlist")
    )
    quarantine = Table(
        fresh_location(spark) / "quarantined_objects", f"{LAKE_OBJECTS}, reason string"
    )
    quarantine.replace(
        inventory.find_invalid_objects(repartition_if_small(objects), watchlist)
    )
    return quarantine.read().selectExpr(
        "object_key", "reason", "CAST(octet_length(body) AS BIGINT) AS body_bytes"
    )


def document_cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the lake's documents to detect schema drift and values that would fail a strict cast."""
    return inventory.profile_fields(
        repartition_if_small(read_table(spark, data_dir, "lake_objects"))
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-message objects into a few large files per UTC day and return archive statistics."""
    archive = Archive(fresh_location(spark))
    archive.pack(read_table(spark, data_dir, "lake_objects"))
    return inventory.archive_listing(archive.read())
