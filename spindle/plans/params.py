"""Parameters that queries derive from the data itself when the caller gives none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingestion_point(table: DataFrame, fraction: float, column: str = "ingested_at") -> dt.datetime | None:
    """The instant ``fraction`` of the way from the first to the last ``column`` value,
    to the microsecond (rounded down)."""
    micros = F.unix_micros(F.col(column))
    row = table.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    at = row["lo"] + int((row["hi"] - row["lo"]) * fraction)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=at)
