"""Fault injection helpers for recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILURE_MESSAGE = "stopped by the test"


def expect_injected_failure():
    """Assert that the block raises an injected failure, regardless of how Spark wraps the exception."""
    return pytest.raises(Exception, match=FAILURE_MESSAGE)


@contextmanager
def stopping_at(owner: object, method: str) -> Iterator[None]:
    """Patch `method` on `owner` to raise, and assert that the block fails with that error."""
    with mock.patch.object(
        owner, method, side_effect=RuntimeError(FAILURE_MESSAGE)
    ), expect_injected_failure():
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return `df` with a filter that fails any task that evaluates a row."""
    return df.repartition(1).filter(
        F.assert_true(F.rand() < F.rand() - 1, FAILURE_MESSAGE).isNull()
    )
