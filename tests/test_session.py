"""Tests for session settings shared by concurrent steps and for shipping the package to executors."""

from contextlib import ExitStack
from zipfile import ZipFile

from pyspark import SparkFiles

from quotelake.session import default_settings
from quotelake.sources.files import ship_package


def test_default_settings_persist_until_last_context_exits_and_preserve_explicit_config(
    spark,
):
    session = spark.newSession()
    settings = {"test.borrowed": "default", "test.own": "default"}
    session.conf.set("test.own", "own")
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(session, settings))
        with default_settings(session, settings):
            first_context.close()
            assert [session.conf.get(key, None) for key in settings] == [
                "default",
                "own",
            ]
    assert [session.conf.get(key, None) for key in settings] == [None, "own"]


def test_package_is_shipped_to_executors_once(spark):
    for session in (spark, spark.newSession()):
        ship_package(session)
    (archive_uri,) = spark.sparkContext.listFiles
    assert (
        "quotelake/sources/objects.py"
        in ZipFile(SparkFiles.get(archive_uri.rpartition("/")[2])).namelist()
    )
