"""Date and time helpers. Record timestamps are timezone-naive, so nothing here depends on the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackroom.functions.text import WHITE_SPACE

# English month abbreviations, in calendar order.
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_STANDARD_DATE_PATTERN = (
    r"\A\w{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [-+]\d{4} [1-9]\d{3}\z"
)

_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]"
_TOKEN_PATTERN = f"[^{WHITE_SPACE}]++"
_DATE_TOKEN_PATTERNS = (
    _TOKEN_PATTERN,
    "(?<month>[A-Za-z]{3})",
    r"(?<day>\d\d?)",
    r"(?<time>\d\d?:\d\d?:\d\d?)",
    _TOKEN_PATTERN,
    r"(?<year>(?!0000)\d{4})",
)
_LENIENT_DATE_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}*+"
    + f"{_WHITESPACE_PATTERN}++".join(_DATE_TOKEN_PATTERNS)
    + rf"(?:{_WHITESPACE_PATTERN}|\z)"
)


def parse_review_date(text: Column | str) -> Column:
    """Read text like `Mon Mar 04 09:15:00 -0700 2024` as a wall-clock time.

    The weekday, the offset and any trailing words are ignored. Text that is unreadable or names an
    impossible time gives null. Nearly all dates have exactly the form above and are cut by position,
    which is several times faster than finding the words of a sloppy one.
    """
    by_position = _format_iso_timestamp(
        *(
            F.substring(text, start, length)
            for start, length in ((5, 3), (9, 2), (12, 8), (27, 4))
        )
    )
    by_regex = _format_iso_timestamp(
        *(F.regexp_extract(text, _LENIENT_DATE_PATTERN, group) for group in range(1, 5))
    )
    iso_text = F.when(F.rlike(text, F.lit(_STANDARD_DATE_PATTERN)), by_position).when(
        F.rlike(text, F.lit(_LENIENT_DATE_PATTERN)), by_regex
    )
    return iso_text.try_cast("timestamp_ntz")


def _format_iso_timestamp(
    month: Column, day: Column, time: Column, year: Column
) -> Column:
    """Build an ISO-style timestamp string. An unknown month maps to 0, which makes the date invalid."""
    month_number = F.find_in_set(F.lower(month), F.lit(MONTHS)).cast("string")
    return F.concat_ws(" ", F.concat_ws("-", year, month_number, day), time)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit(timestamp)` would shift it by the Python process's time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_instant(column: str) -> Column:
    """Interpret a naive timestamp as UTC. Watermarks need a timezone-aware type, and UTC avoids DST shifts."""
    return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")


def cast_to_date(column: str) -> Column:
    return F.col(column).cast("date")


@dataclass(frozen=True)
class ReportWindow:
    """A range of record timestamps. Both bounds are exclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"the window must start before it ends, got {self.start} to {self.end}"
            )

    @property
    def label(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    def contains(self, column: str) -> Column:
        return (F.col(column) > timestamp_ntz_lit(self.start)) & (
            F.col(column) < timestamp_ntz_lit(self.end)
        )
