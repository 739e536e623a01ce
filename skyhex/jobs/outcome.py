"""The result type and logging helper shared by all jobs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger("skyhex")


class Outcome(NamedTuple):
    """A job's lazily evaluated row-level output and its summary counts."""

    rows: DataFrame
    counts: dict[str, int]


def report(job_name: str, df: DataFrame, **counts: int) -> Outcome:
    """Log the counts of a completed job and return its result."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return Outcome(df, counts)
