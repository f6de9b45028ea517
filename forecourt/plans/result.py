"""The result type returned by jobs."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

_log = logging.getLogger("forecourt")


@dataclass(frozen=True)
class JobResult:
    """A job's main output (``rows``), metrics (``figures``) and secondary tables (``reports``).

    ``written_to`` is the directory that the job published, or None if it wrote nothing.
    """

    job: str
    rows: DataFrame
    figures: dict[str, Any] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)
    written_to: str | None = None

    def __post_init__(self) -> None:
        _log.info(
            "%s: %s, wrote %s", self.job, self.figures, self.written_to or "nothing"
        )


def collect_metrics(single_row_df: DataFrame) -> dict[str, Any]:
    return single_row_df.first().asDict()
