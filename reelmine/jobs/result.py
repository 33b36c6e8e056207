"""The return type shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and user-facing summary lines."""

    rows: DataFrame
    summary: Sequence[str] = ()
