"""Check exact-result jobs against reference SQL on sample data with edge cases, and run all jobs on empty tables."""

import pyarrow.parquet as pq
import pytest

from quotelake.plans.catalog import JOBS
from quotelake.plans.end_to_end import build_all_models, model_checks
from quotelake.sources.inputs import INPUT_SCHEMAS, table_path
from tests.comparison import assert_same_rows, run_sql
from tests.statements import SQL_BY_JOB


@pytest.fixture(scope="module")
def results(head_start, data_dir):
    return head_start(
        test_job_matches_its_sql,
        "job",
        lambda spark, job: job(spark, data_dir).toArrow(),
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_its_sql(job, results, data_dir):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)


@pytest.fixture(scope="module")
def results_of_nothing(head_start, data_dir, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty_tables")
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(data_dir, table_name)).empty_table(),
            table_path(empty_data_dir, table_name),
        )
    return head_start(
        test_job_copes_with_empty_tables,
        "job",
        lambda spark, job: job(spark, str(empty_data_dir)).collect(),
    )


@pytest.mark.parametrize("job", JOBS.values())
def test_job_copes_with_empty_tables(job, results_of_nothing):
    rows = results_of_nothing[job].result()
    if job in (build_all_models, model_checks):
        assert {row[-2:] for row in rows} == {(0, 0)}
    else:
        assert rows == []
