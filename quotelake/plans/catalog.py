"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import (
    audits,
    charts,
    end_to_end,
    gold,
    indicators,
    ingest,
    lake,
    learning,
    loads,
    market,
    silver,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        ingest,
        loads,
        silver,
        gold,
        end_to_end,
        streams,
        lake,
        audits,
        charts,
        indicators,
        market,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
