"""End-to-end CLI tests, from vendor responses to chart output."""

import shlex

import pyarrow.parquet as pq
import pytest

from quotelake import schemas
from quotelake.cli import main
from quotelake.plans.catalog import JOBS
from tests.builders import (
    NOON,
    cursors,
    document,
    to_utc_datetime,
    quote,
    make_raw_df,
    table,
    watchlist,
)


def run(command: str) -> None:
    main(shlex.split(command))


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    run("jobs")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_command_writes_output_and_fails_if_path_exists(spark, data_dir, tmp_path):
    command = f"run lake_listing {data_dir} --output {tmp_path}/result"
    run(command)
    assert "TIE" in pq.read_table(tmp_path / "result")["folder"].to_pylist()
    with pytest.raises(Exception, match="already exists"):
        run(command)


def test_store_commands_end_to_end(spark, tmp_path, capsys):
    response = document(t=NOON + 60, c=12.5, without=["symbol", "fetched_at"])
    inputs = {
        "polls": table(
            spark,
            schemas.POLL_RESPONSES,
            [(1, "AAA", to_utc_datetime(NOON + 60), 200, response)],
        ),
        "raw": make_raw_df(spark, quote(c=11.5)),
        "cursors": cursors(spark, AAA=NOON),
        "watchlist": watchlist(spark, "AAA"),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / name))
    (tmp_path / "bucket/AAA").mkdir(parents=True)
    (tmp_path / f"bucket/AAA/{NOON - 60}.json").write_text(
        document(t=NOON - 60, c=10.5)
    )
    store_arg, topic_arg, watchlist_arg = (
        f"--{name} {tmp_path / name}" for name in ("store", "topic", "watchlist")
    )
    date_args = "--first 2025-03-17 --last 2025-03-17"

    run(f"adopt {store_arg} {tmp_path}/raw {tmp_path}/cursors")
    run(f"publish {topic_arg} {tmp_path}/polls")
    run(f"land {store_arg} {topic_arg}")
    run(f"landed {store_arg} AAA")
    run(f"cycle {store_arg} {watchlist_arg}")
    run(f"cycle {store_arg} {watchlist_arg} --bucket {tmp_path}/bucket")
    run(f"backfill {store_arg} {watchlist_arg} --bucket {tmp_path}/bucket")
    run(f"repair {store_arg}")
    run(f"status {store_arg}")
    run(f"compact {store_arg} {date_args}")
    run(f"check {store_arg}")
    run(f"chart {store_arg} {date_args} AAA")
    run(f"sql {store_arg} 'SELECT sum(current_price) AS sum FROM gold_kpi_history'")

    output = capsys.readouterr().out.replace(" ", "")
    assert "|AAA|2025-03-17|10.5|12.5|10.5|12.5|NULL|" in output and "|34.5|" in output
    assert (
        "raw=2,cursors=2,silver=2,gold=2" in output
        and f"|AAA/{NOON + 60}.json|" in output
    )

    (compacted_file,) = tmp_path.glob("store/silver_quotes/month=*/*.parquet")
    compacted_file.with_name("copy.parquet").write_bytes(compacted_file.read_bytes())
    with pytest.raises(SystemExit, match="silver_quotes: 3 rows break unique_key"):
        run(f"check {store_arg}")
    run(f"rebuild {store_arg}")
    run(f"check {store_arg}")
