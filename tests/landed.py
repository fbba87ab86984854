"""Write synthetic files to a landing zone."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from tests.rows import may_datetime, may_date


def write_landing_file(
    zone: str | Path, day: int, file_id: int, name: str, *lines: str
) -> None:
    """Write a file to the landing partition for the given day in May."""
    directory = Path(zone, f"batch_date={may_date(day)}", f"file_id={file_id}")
    directory.mkdir(parents=True)
    (directory / name).write_bytes("\n".join(lines).encode())


def drop(zone: str | Path, day: int, path: str, *lines: str) -> None:
    """Write a file at any path in the zone and set its modification time to the given day in May."""
    file = Path(zone, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("\n".join(lines).encode())
    mtime = may_datetime(day, 12).replace(tzinfo=timezone.utc).timestamp()
    os.utime(file, (mtime, mtime))


def author_line(author_id: int, name: str, record_time: datetime) -> str:
    return f"{author_id},{name},writer,,4.5,1,1,{record_time}"


def review_line(
    review_id: int, author_id: int, book_id: int, record_time: datetime
) -> str:
    return f"{review_id},1,{book_id},{author_id},fine,4.0,0,False,,Mon Mar 04 09:15:00 -0700 2024,unknown,1,0,,{record_time}"


def one_line_per_entity(record_time: datetime) -> dict[str, str]:
    """Return CSV lines keyed by file name for one review and its author, book and user, all with ID 1."""
    return {
        "author.csv": author_line(1, " Ann  Other ", record_time),
        "reviews.csv": review_line(1, 1, 1, record_time),
        "book.csv": f"1,A title{',' * 11}4.0,,,1,,{record_time}",
        "user.csv": f'1,reader,,"1 Road\nNorth"{"," * 6}{record_time}',
    }


def land_sample_files(zone: str | Path, day: int, record_time: datetime) -> None:
    for index, (name, line) in enumerate(one_line_per_entity(record_time).items()):
        write_landing_file(zone, day, 100 * day + index, name, "header", line)
