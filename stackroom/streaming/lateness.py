"""Late-data detection and a watermark that never drops on-time rows.

Lateness is determined from each row alone, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackroom.entities import BATCH_DATE, RECORD_TIME
from stackroom.functions.dates import to_utc_instant, cast_to_date

ALLOWED_LATENESS_DAYS = 7
EVENT_TIME = "event_time"


def is_on_time() -> Column:
    """Return whether a row was delivered on its record date or within the allowed lateness. Never null."""
    return F.coalesce(
        F.datediff(BATCH_DATE, cast_to_date(RECORD_TIME)).between(
            0, ALLOWED_LATENESS_DAYS
        ),
        F.lit(False),
    )


def with_event_time_watermark(df: DataFrame, column: str = EVENT_TIME) -> DataFrame:
    """Add the record time as a watermarked event-time column. Expects on-time rows arriving in delivery order.

    The delay is eight days because one delivery covers its own day and the seven full days before it.
    """
    return df.withColumn(column, to_utc_instant(RECORD_TIME)).withWatermark(
        column, f"{ALLOWED_LATENESS_DAYS + 1} days"
    )
