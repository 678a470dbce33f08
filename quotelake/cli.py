"""Run a ready-made job on a data folder, or operate a lasting store of quotes."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.functions.clock import MARKET_ZONE
from quotelake.operators.dates import days_between
from quotelake.operators.quotes import to_raw_quotes
from quotelake.plans.catalog import JOBS
from quotelake.session import create_session
from quotelake.sources.files import Location
from quotelake.sources.objects import Bucket
from quotelake.sources.tables import scan
from quotelake.sources.topics import FolderTopic, KafkaTopic, Topic, publish
from quotelake.streaming.consumer import LakeConsumer
from quotelake.streaming.live import Schedule, serve
from quotelake.warehouse.checks import check_models
from quotelake.warehouse.cycle import Progress, Warehouse
from quotelake.warehouse.loader import Load
from quotelake.warehouse.models import MODEL_NAMES

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    result = args.action(
        SparkSession.getActiveSession() or create_session(args.master), args
    )
    if not isinstance(result, DataFrame):
        print(result or "done")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


# One function per command. Its name and docstring are the command's name and help.


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a ready-made job on a folder of input tables"""
    return JOBS[args.job](spark, args.data_dir)


def _publish(spark: SparkSession, args: Arguments) -> dict[str, int]:
    """send a table of vendor answers to the topic"""
    return publish(
        scan(spark, schemas.POLL_RESPONSES, [args.polls]), _get_topic(spark, args)
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """land the topic's backlog in the store's lake"""
    _get_consumer(spark, args).drain(_get_topic(spark, args).stream())


def _landed(spark: SparkSession, args: Arguments) -> DataFrame:
    """read one symbol's objects from the store's lake"""
    return _get_consumer(spark, args).lake.objects(symbol=args.symbol)


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """start a store from an existing raw table and its cursors"""
    raw = to_raw_quotes(spark.read.parquet(args.raw), strict=not args.lenient)
    _get_warehouse(spark, args).adopt(
        scan(spark, schemas.LOAD_CURSORS, [args.cursors]), raw
    )


def _cycle(spark: SparkSession, args: Arguments) -> Load | None:
    """load what is new, advance the cursors and refresh the models"""
    if args.bucket:
        bucket = Bucket(Location(spark, args.bucket))
        watchlist = _read_watchlist(spark, args)
        return _get_warehouse(spark, args).run_cycle(
            bucket.listing(watchlist), watchlist, bucket.with_body
        )
    return _get_warehouse(spark, args).run_lake_cycle(
        _get_consumer(spark, args).lake, _read_watchlist(spark, args)
    )


def _serve(spark: SparkSession, args: Arguments) -> None:
    """keep landing the topic and running cycles until interrupted"""
    parts = (
        _get_topic(spark, args).stream(),
        _get_consumer(spark, args),
        _get_warehouse(spark, args),
    )
    with serve(
        *parts, lambda: _read_watchlist(spark, args), Schedule(load_every=args.every)
    ) as service:
        service.wait()


def _status(spark: SparkSession, args: Arguments) -> Progress:
    """show the last raw batch that each stage covers"""
    return _get_warehouse(spark, args).progress()


def _backfill(spark: SparkSession, args: Arguments) -> Load:
    """recover the objects that cycles have passed over"""
    return _get_warehouse(spark, args).backfill(
        _read_objects(spark, args), _read_watchlist(spark, args)
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """replace all models by a full refresh"""
    _get_warehouse(spark, args).rebuild_models()


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """take in the vendor's corrections, and show the quotes that they replace or remove"""
    return (
        _get_warehouse(spark, args)
        .repair()
        .select("action", "symbol", "trade_date", "market_timestamp_raw")
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """pack the small files that cycles have left: in the raw table, and in the models for a range of dates"""
    _get_warehouse(spark, args).compact(days_between(args.first, args.last))


def _check(spark: SparkSession, args: Arguments) -> None:
    """test the stored models' keys and values, and fail if a rule is broken"""
    # At most one row per rule.
    broken = (
        check_models(_get_warehouse(spark, args).models)
        .filter("failures > 0")
        .collect()
    )
    if broken:
        raise SystemExit(
            "\n".join(
                f"{row.model}: {row.failures} rows break {row.rule}" for row in broken
            )
        )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """query the store's models by name"""
    models = _get_warehouse(spark, args).models
    for name in (name for name in MODEL_NAMES if name in args.query.lower()):
        models.read(name).createOrReplaceTempView(name)
    return spark.sql(args.query)


def _expose(spark: SparkSession, args: Arguments) -> None:
    """keep the store's models as views in a database, for dashboards that share the catalog"""
    _get_warehouse(spark, args).models.register_views(args.database)


def _chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """read one symbol's bars and ATR for a range of dates"""
    return _get_warehouse(spark, args).models.chart_range(
        args.symbol, args.first, args.last
    )


def _get_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(
            spark,
            args.kafka,
            args.topic,
            dict(option.split("=", 1) for option in args.kafka_option),
        )
    return FolderTopic(Location(spark, args.topic))


def _get_consumer(spark: SparkSession, args: Arguments) -> LakeConsumer:
    return LakeConsumer(Location(spark, args.store) / "lake")


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(Location(spark, args.store), args.grain, args.zone)


def _read_watchlist(spark: SparkSession, args: Arguments) -> DataFrame:
    return scan(spark, schemas.WATCHLIST, [args.watchlist])


def _read_objects(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.bucket:
        return _get_consumer(spark, args).lake.objects()
    bucket = Bucket(Location(spark, args.bucket))
    return bucket.with_body(bucket.listing(_read_watchlist(spark, args)))


def _build_parser() -> argparse.ArgumentParser:
    store, topic, listed, bucket, dates, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument(
        "--store",
        required=True,
        help="folder of the lake, the raw table and the models",
    )
    store.add_argument(
        "--grain",
        choices=["day", "month"],
        default="month",
        help="partitions of silver; keep it fixed",
    )
    store.add_argument(
        "--zone", default=MARKET_ZONE, help="time zone of the exchange; keep it fixed"
    )
    topic.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a topic name"
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    topic.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )
    listed.add_argument(
        "--watchlist", required=True, help="Parquet table of the symbols to load"
    )
    bucket.add_argument(
        "--bucket",
        help="load from this folder of one-quote files instead of the store's lake",
    )
    dates.add_argument(
        "--first",
        required=True,
        type=date.fromisoformat,
        help="first trading date, as YYYY-MM-DD",
    )
    dates.add_argument(
        "--last",
        required=True,
        type=date.fromisoformat,
        help="last trading date, included",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the ready-made jobs")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=shared
        )
        own.set_defaults(action=action)
        return own

    run = command(_run, output)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that `jobs` lists"
    )
    run.add_argument("data_dir", help="folder of the input tables")
    command(_publish, topic).add_argument(
        "polls", help="Parquet table of vendor answers"
    )
    command(_land, store, topic)
    command(_landed, store, output).add_argument("symbol")
    adopt = command(_adopt, store)
    adopt.add_argument(
        "raw", help="Parquet table with the quote fields, as numbers or as text"
    )
    adopt.add_argument("cursors", help="Parquet table of load cursors")
    adopt.add_argument(
        "--lenient",
        action="store_true",
        help="take values that are no numbers as null, not as errors",
    )
    command(_cycle, store, listed, bucket)
    command(_serve, store, topic, listed).add_argument(
        "--every", default=Schedule.load_every, help="cycle interval"
    )
    command(_status, store)
    command(_backfill, store, listed, bucket)
    command(_rebuild, store)
    command(_repair, store, output)
    command(_compact, store, dates)
    command(_check, store)
    command(_sql, store, output).add_argument(
        "query", help=f"Spark SQL over {', '.join(MODEL_NAMES)}"
    )
    command(_expose, store).add_argument(
        "database", help="an existing database of the catalog"
    )
    command(_chart, store, dates, output).add_argument("symbol")
    return parser
