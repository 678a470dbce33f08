"""Tests that streaming results are unaffected by batch boundaries, redeliveries and restarts."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quotelake.operators import bars
from quotelake.operators.indicators import with_rsi, with_sma
from quotelake.plans import ingest_sql, streams_sql
from quotelake.sources.files import Location
from quotelake.sources.inputs import stream_table, table_path
from quotelake.sources.topics import FolderTopic
from quotelake.streaming.arrivals import FeedSessionsJob, LateMessagesJob
from quotelake.streaming.consumer import LakeConsumer
from quotelake.streaming.indicators import LiveIndicatorsJob
from quotelake.streaming.job import StreamJob
from quotelake.streaming.ordered import RANGE_MESSAGES_KEY, OrderedJob
from quotelake.streaming.ticks import LiveTilesJob, SilverStream
from quotelake.warehouse.followers import (
    create_daily_bars_table,
    create_interval_bars_table,
    create_price_alerts_table,
)
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    document,
    make_messages_df,
    quote,
    make_raw_df,
    collect_sorted_rows,
    make_silver_df,
)
from tests.comparison import assert_same_rows, run_sql
from tests.failures import FAILURE_MESSAGE, expect_injected_failure


@dataclass(frozen=True)
class StreamCase:
    """A streaming job factory and the reference SQL for each output table under the job's root."""

    make: Callable[[Location], StreamJob]
    tables: dict[str, Callable[[Location], DataFrame]]
    in_any_order: bool = True
    source: str = "topic_messages"


STREAM_CASES = {
    "silver and its followers": StreamCase(
        lambda root: SilverStream(
            root,
            [
                create_daily_bars_table(root),
                create_interval_bars_table(root, 300),
                create_price_alerts_table(root),
            ],
        ),
        {
            streams_sql.STREAMED_QUOTES: lambda root: SilverStream(
                root
            ).silver.table.read(),
            streams_sql.STREAMED_DAILY_BARS: lambda root: create_daily_bars_table(
                root
            ).table.read(),
            streams_sql.FIVE_MINUTE_BARS: lambda root: create_interval_bars_table(
                root, 300
            ).table.read(),
            streams_sql.PRICE_ALERTS: lambda root: create_price_alerts_table(
                root
            ).table.read(),
        },
        in_any_order=False,
    ),
    "late messages": StreamCase(
        LateMessagesJob,
        {streams_sql.LATE_MESSAGES: lambda root: LateMessagesJob(root).read()},
        in_any_order=False,
    ),
    "indicators": StreamCase(
        LiveIndicatorsJob,
        {
            streams_sql.LIVE_INDICATORS: lambda root: LiveIndicatorsJob(
                root
            ).table.read()
        },
        source="raw_quotes",
    ),
    "lake": StreamCase(
        LakeConsumer,
        {ingest_sql.LANDED_BODIES: lambda root: LakeConsumer(root).lake.objects()},
    ),
    "tiles": StreamCase(
        LiveTilesJob,
        {streams_sql.LIVE_TILES: lambda root: LiveTilesJob(root).table.read()},
    ),
    "sessions": StreamCase(
        FeedSessionsJob,
        {streams_sql.FEED_SESSIONS: lambda root: FeedSessionsJob(root).read()},
    ),
}


def split_into_overlapping_batches(
    table: pa.Table, in_any_order: bool
) -> list[pa.Table]:
    """Split into three overlapping batches: each spanning the full time range if `in_any_order`, else consecutive."""
    table, batch_size = table.sort_by(table.column_names[0]), len(table) // 3
    if in_any_order:
        return [pa.concat_tables([table[start::3], table[::10]]) for start in (2, 0, 1)]
    return [table[:batch_size], table[batch_size - 20 : -25], table[2 * batch_size :]]


def inject_failure_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail between the write and the checkpoint commit of every batch except the first."""
    method_name = "process_range" if isinstance(job, OrderedJob) else "process"
    original_process = getattr(job, method_name)

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        if batch_id:
            raise RuntimeError(FAILURE_MESSAGE)

    setattr(job, method_name, process_then_fail)
    return job


@pytest.fixture(scope="module")
def roots(head_start, data_dir, tmp_path_factory):
    case_dirs = {name: tmp_path_factory.mktemp("stream") for name in STREAM_CASES}

    def run_case(spark, name: str) -> Location:
        case = STREAM_CASES[name]
        root = Location(spark, str(case_dirs[name] / "store"))
        input_dir = Path(table_path(case_dirs[name], case.source))
        input_dir.mkdir()
        rows = pq.read_table(table_path(data_dir, case.source))
        for batch_id, batch in enumerate(
            split_into_overlapping_batches(rows, case.in_any_order)
        ):
            pq.write_table(batch, input_dir / f"{batch_id}.parquet")
            source_df = stream_table(spark, case_dirs[name], case.source)
            if batch_id == 1:
                with expect_injected_failure():
                    inject_failure_before_commit(case.make(root)).drain(source_df)
            case.make(root).drain(source_df)
        return root

    return head_start(
        test_a_stream_fed_in_parts_and_restarted_matches_its_sql, "name", run_case
    )


def assert_stream_matches_sql(case: StreamCase, root: Location, data_dir: str) -> None:
    for reference_sql, read_output in case.tables.items():
        expected = run_sql(reference_sql, data_dir)
        actual_df = read_output(root).withColumnRenamed("arrival_seq", "msg_offset")
        assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_a_stream_fed_in_parts_and_restarted_matches_its_sql(name, roots, data_dir):
    assert_stream_matches_sql(STREAM_CASES[name], roots[name].result(), data_dir)


@pytest.mark.parametrize(
    "name", [name for name, stream in STREAM_CASES.items() if not stream.in_any_order]
)
def test_out_of_order_backlog_is_processed_in_offset_ranges_and_resumes_after_failure(
    spark, name, data_dir, tmp_path
):
    session = spark.newSession()
    case = STREAM_CASES[name]
    rows = pq.read_table(table_path(data_dir, case.source))
    input_dir = Path(table_path(tmp_path, case.source))
    rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    input_dir.mkdir()
    for file_index in (0, 1):
        pq.write_table(rows[file_index::2], input_dir / f"{file_index}.parquet")
    session.conf.set("spark.quotelake.stream.batchBytes", "1")
    session.conf.set(RANGE_MESSAGES_KEY, str(len(rows) // 3 + 1))
    root = Location(session, str(tmp_path / "store"))
    source_df = stream_table(session, tmp_path, case.source)

    with expect_injected_failure():
        inject_failure_before_commit(case.make(root)).drain(source_df)
    assert case.make(root).ranges_done() == 1
    case.make(root).drain(source_df)

    assert case.make(root).ranges_done() == 3
    assert_stream_matches_sql(case, root, data_dir)


def test_unseen_offset_below_high_water_mark_is_quarantined_but_redelivery_is_not(
    spark, root
):
    topic = FolderTopic(root / "topic")
    silver_job = SilverStream(root)
    late_messages_job = LateMessagesJob(root)
    for payloads in [
        {5: document(c=5)},
        {3: document(c=3), 4: document("BBB"), 5: document(c=5), 6: document(c=6)},
    ]:
        topic.send(make_messages_df(spark, payloads))
        for job in (silver_job, late_messages_job):
            job.drain(topic.stream())

    assert collect_sorted_rows(silver_job.silver.table.read(), "arrival_seq") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(silver_job.rejected(), "reason", "payload") == [
        ("overtaken", document(c=3))
    ]
    assert (
        collect_sorted_rows(late_messages_job.overtaken(), "msg_offset"),
        collect_sorted_rows(late_messages_job.read(), "msg_offset"),
    ) == ([(3,)], [(6,)])


def test_invalid_messages_are_quarantined_without_blocking_later_valid_message(
    spark, root
):
    topic = FolderTopic(root / "topic")
    job = SilverStream(root)
    # The truncated JSON payload is synthetic test data.
    for payloads in [
        {1: document(c=0), 2: '{"c":', 3: document(None)},
        {4: document(c=4), 5: document(c=5)},
    ]:
        topic.send(make_messages_df(spark, payloads))
        job.drain(topic.stream())

    assert collect_sorted_rows(job.silver.table.read(), "current_price") == [(4,)]
    assert collect_sorted_rows(job.rejected(), "reason", "payload") == [
        ("null_key", document(None)),
        ("price", document(c=0)),
        ("unreadable", '{"c":'),
    ]


def test_late_close_updates_subsequent_indicators_including_thinly_traded_symbols(
    spark, root
):
    history = [
        quote("DAILY", NOON - n * SECONDS_PER_DAY, 1.0 + n % 7) for n in range(200)
    ]
    history += [
        quote("THIN", NOON - 14 * n * SECONDS_PER_DAY, 1.0 + n % 5) for n in range(25)
    ]
    late_quotes = [
        quote(symbol, NOON - 28 * SECONDS_PER_DAY + 1, 50.0)
        for symbol in ("DAILY", "THIN", "NEW")
    ]
    job = LiveIndicatorsJob(root)

    job.process(make_raw_df(spark, *history), 0)
    older_files = {
        file for file in job.table.read().inputFiles() if "month=2024" in file
    }
    job.process(make_raw_df(spark, *late_quotes, first_seq=1_000), 1)

    expected_df = with_rsi(
        with_sma(bars.daily_bars(make_silver_df(spark, *history, *late_quotes)), [20])
    )
    assert_same_rows(job.table.read(), expected_df.select(*job.table.read().columns))
    assert older_files and older_files <= set(job.table.read().inputFiles())


@pytest.mark.parametrize("source", ["table", "topic"])
def test_backlog_is_processed_in_size_limited_batches(spark, root, tmp_path, source):
    session = spark.newSession()
    session.conf.set("spark.quotelake.stream.batchBytes", "1")
    topic = FolderTopic(Location(session, str(tmp_path / "topic")))
    for offset in (3, 1, 2):
        message_df = make_messages_df(
            session, {offset: document(t=NOON + offset)}
        ).coalesce(1)
        message_df.write.parquet(table_path(tmp_path, "topic_messages"), mode="append")
        topic.send(message_df)
    job = LiveTilesJob(root)

    job.drain(
        topic.stream()
        if source == "topic"
        else stream_table(session, tmp_path, "topic_messages")
    )

    assert job.table.version() == 2 and collect_sorted_rows(
        job.table.read(), "arrival_seq"
    ) == [(3,)]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, tmp_path, "topic_messages")
