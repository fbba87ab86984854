"""The CSV dialect shared by all zones, and CSV-backed tables.

Files are UTF-8 with a header. Fields are quoted only where needed, quotes are escaped by doubling,
backslashes and whitespace are preserved, and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stackroom.storage.table import Table

FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Pin the line separator to LF, because auto-detection also rewrites CRLF inside quoted fields.
# An empty line in a CRLF file then starts with CR and is skipped as a comment.
READ_OPTIONS = {
    **FIELD_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "comment": "\r",
}

# Multiline CSV files are not splittable (one task per file), so limit the output file size.
WRITE_OPTIONS = {
    **FIELD_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "250000",
}

# The fastest level gives most of the compression. Gzip is not splittable, so the record limit is even lower.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "25000",
}


def write_csv(df: DataFrame, path: str, append: bool = False, **options: str) -> None:
    """Write `df` as CSV files. Fails if `path` already exists, unless `append` is set."""
    df.write.mode("append" if append else "error").options(
        **{**WRITE_OPTIONS, **options}
    ).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    null_value: str = "",
) -> DataFrame:
    """Read trusted CSV files, mapping columns by position. A malformed record fails the job.

    Fields that are empty or equal to `null_value` become null. For untrusted files, see the `records` module.
    """
    options = {
        **READ_OPTIONS,
        "mode": "FAILFAST",
        "nullValue": null_value,
        "emptyValue": null_value,
    }
    return spark.read.schema(schema).options(**options).csv(paths)


class CsvTable(Table):
    """A table stored as CSV files, for consumers that cannot read Parquet."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **write_options: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._write_options = write_options

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_csv(self.spark, paths, self.schema)

    def _write(
        self,
        df: DataFrame,
        path: str,
        num_buckets: int | None,
        num_files: int | None,
        rebalance: bool,
    ) -> None:
        write_csv(df, path, **self._write_options)


def export_gzip(df: DataFrame, path: str, num_files: int) -> CsvTable:
    """Overwrite the export at `path` with `num_files` gzip CSV files of roughly equal row counts."""
    table = CsvTable(
        df.sparkSession, path, df.schema, compression="gzip", maxRecordsPerFile="0"
    )
    table.overwrite(df.repartition(num_files))
    return table
