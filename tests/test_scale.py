"""Scalability tests for physical plans, non-broadcast joins and task retries."""

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotelake.operators.bars import daily_bars
from quotelake.operators.quotes import silver_quotes, to_silver_quotes_by_day
from quotelake.plans import (
    audits,
    charts,
    gold_sql,
    indicators,
    ingest,
    lake,
    loads,
    market,
    streams,
)
from quotelake.plans.common import read_raw_quotes
from quotelake.warehouse import followers
from quotelake.warehouse.silver import SilverLayer
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    disable_broadcast_and_coalescing,
    get_physical_plan,
    quote,
    make_raw_df,
)
from tests.comparison import assert_same_rows, run_sql
from tests.statements import SQL_BY_JOB


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (indicators.indicator_panel, 2),
        (indicators.smoothed_rsi_atr, 2),
        (indicators.max_drawdown, 2),
        (indicators.backtest_trend_rules, 2),
        (market.top_movers, 2),
        (charts.symbol_volatility, 2),
        (audits.incremental_drift, 1),
        (lake.lake_listing, 1),
    ],
)
def test_job_plan_has_one_scan_and_expected_shuffle_count(
    spark, data_dir, job, shuffles
):
    plan = get_physical_plan(job(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == shuffles


def test_daily_bars_plan_uses_map_side_reduction_and_column_pruning(spark, data_dir):
    bars_df = daily_bars(silver_quotes(read_raw_quotes(spark, data_dir)))

    bars_shuffle_input, quotes_shuffle_input = re.findall(
        r"Exchange .*\n(.*)", get_physical_plan(bars_df)
    )
    assert re.search(r"HashAggregate.*partial_", bars_shuffle_input) and re.search(
        r"WindowGroupLimit.*Partial", quotes_shuffle_input
    )
    formatted_plan = get_physical_plan(bars_df, "formatted")
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(t)]" in formatted_plan
    assert not {"d", "dp", "loaded_at"} & set(
        re.findall(r"(\w+):", re.search("ReadSchema: (.*)", formatted_plan)[1])
    )


def test_daily_bars_reuse_day_partitioning_with_many_shuffle_partitions(
    spark, data_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    plan = get_physical_plan(
        daily_bars(to_silver_quotes_by_day(read_raw_quotes(session, data_dir)))
    )
    assert re.findall(r"Exchange \w+\((.*?)\)", re.sub(r"#\d+", "", plan)) == [
        "symbol, trade_date, 2000"
    ]


def test_skewed_quote_key_is_deduplicated_before_repartitioning_by_day(large_scale):
    regular_quotes = [
        quote(f"S{n % 40}", NOON + n // 80 * SECONDS_PER_DAY + n, float(n + 1))
        for n in range(600)
    ]
    duplicate_quotes = [
        quote("HOT", c=float(n + 1), fetched_at=NOON + n) for n in range(300)
    ]
    raw_df = make_raw_df(large_scale, *regular_quotes, *duplicate_quotes)
    max_group_sizes = []
    original_repartition = type(raw_df).repartition

    def repartition_spy(df, *keys):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_repartition(df, *keys)

    with mock.patch.object(type(raw_df), "repartition", repartition_spy):
        partitioned_df = to_silver_quotes_by_day(raw_df)

    assert max_group_sizes == [2]
    assert_same_rows(partitioned_df, silver_quotes(raw_df))


JOBS_WITH_LOOKUPS = [
    indicators.indicator_panel,
    ingest.reland_topic_into_lake,
    loads.load_new_objects,
    loads.backfill_missed_objects,
    lake.quarantine_lake_objects,
    audits.cursor_audit,
    charts.chart_downsample,
    market.correlated_symbol_groups,
    streams.stream_late_messages,
]


@pytest.fixture(scope="module")
def results_without_broadcasts(head_start, data_dir):
    def run_job(spark, job):
        return job(disable_broadcast_and_coalescing(spark), data_dir).toArrow()

    return head_start(
        test_a_job_gives_the_same_result_when_its_lookups_are_too_large_to_broadcast,
        "job",
        run_job,
    )


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_a_job_gives_the_same_result_when_its_lookups_are_too_large_to_broadcast(
    job, results_without_broadcasts, data_dir
):
    assert_same_rows(
        results_without_broadcasts[job].result(), run_sql(SQL_BY_JOB[job], data_dir)
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, root, data_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the test makes each task fail once")

    raw_df = read_raw_quotes(spark, data_dir)
    bars = followers.create_daily_bars_table(root, "month")
    SilverLayer(root, [bars]).merge(
        raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    )

    expected = run_sql(gold_sql.DAILY_BARS, data_dir)
    assert_same_rows(bars.table.read().select(*expected.column_names), expected)
