"""Scheduled-run parameters.

The clock is always an argument: jobs take ``as_of`` (the run date) and
``run_ts`` (the load timestamp) instead of reading the wall clock, so a
rerun reproduces its output. The defaults are those of the January 2026
monthly run over the 2019-2025 report history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


@dataclass(frozen=True)
class RunParams:
    as_of: dt.date = dt.date(2026, 1, 10)
    run_ts: dt.datetime = dt.datetime(2026, 1, 10, 12, 0)
    start_year: int = 2019
    end_year: int = 2025
    archive_prefix: str = "landing/cvm"

    @property
    def transformed_at(self) -> Column:
        """Model timestamp (session time zone)."""
        return F.lit(self.run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast(TimestampType())

    @property
    def ingested_at(self) -> Column:
        """Load timestamp of bronze rows (no time zone)."""
        return F.lit(self.run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast(TimestampNTZType())

    def replace(self, **kw) -> "RunParams":
        d = {**self.__dict__, **kw}
        return RunParams(**d)


DEFAULT_RUN = RunParams()


def ts_ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(TimestampNTZType())
