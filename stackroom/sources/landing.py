"""Storage zones for delivered files: the landing zone and its working copy.

A file's full path is `batch_date=<date>/file_id=<id>/<name>`. This prevents file name collisions
and lets Spark read the date and ID as partition columns. Names are URL-encoded, which leaves
typical names unchanged.

A supplier may omit either directory or both, e.g. a plain `reviews.csv` at the root of the landing zone.
The date then defaults to the file's modification date, and the ID is derived from its path.
`<name>` may also be a directory of Spark-style `part-*.csv` files, or of numbered deliveries of
such files. Part files may be compressed (`part-*.csv.gz`). Working copies always use the full path.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackroom.entities import BATCH_DATE, ENTITIES, STRING, Entity, extend_schema
from stackroom.scratch import Workspace
from stackroom.sources import file_tasks
from stackroom.sources.csv_files import GZIP_OPTIONS, write_csv
from stackroom.storage.files import Folder
from stackroom.storage.snapshots import VersionedFolder

log = logging.getLogger(__name__)

# Ship the task code with each job, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

_PART_FILE_PATTERN = r"(?:/delivery=\d+)?/part-[^/]+\.csv(?:\.gz)?"
_FILE_PATH_PATTERN = rf"(?s)\A(?:batch_date=([^/]+)/)?(?:file_id=([^/]+)/)?(.+?)({_PART_FILE_PATTERN})?\z"
_DAY_MILLISECONDS = 86_400_000


def landed_since(start_date: date | None) -> Column:
    """Return a predicate matching batches on or after `start_date`, or all rows if it is None."""
    return F.col(BATCH_DATE) >= F.lit(start_date) if start_date else F.lit(True)


class FileZone:
    """A directory of delivered files. Listing, copying and hashing all run on executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def restore(self, files: DataFrame) -> int:
        """Restore archived files (`file_id`, `batch_date`, `file_name`, `content`) and return the file count."""
        self.folder.create()
        contents = files.select(
            full_path().alias("path"), F.col("content").cast("binary")
        )
        return contents.mapInArrow(
            partial(file_tasks.write_files, self.folder.uri), "path string"
        ).count()

    def deliver(self, df: DataFrame, entity: Entity, batch_date: date) -> None:
        """Append `df` to the entity's delivery for `batch_date` as gzip CSV files with headers."""
        path = self.folder.child(f"{BATCH_DATE}={batch_date}/{entity.file_name}")
        write_csv(df.select(*entity.columns), path, append=True, **GZIP_OPTIONS)

    def deliver_plain(self, df: DataFrame, entity: Entity) -> None:
        """Write `df` as one CSV with a header at the zone root. Parts are written in parallel and merged by one task."""
        with Workspace(self.spark) as workspace:
            parts_folder = Folder(self.spark, workspace.new_path())
            write_csv(df.select(*entity.columns), parts_folder.path, header="false")
            columns = F.lit(entity.file_name).alias("path"), F.lit(
                ",".join(entity.columns) + "\n"
            ).alias("header")
            target_df = self.spark.range(1, numPartitions=1).select(*columns)
            target_df.mapInArrow(
                partial(file_tasks.join_parts, parts_folder.uri, self.folder.uri),
                target_df.schema,
            ).count()

    def listing(self, since: date | None = None) -> DataFrame:
        """Return one row per file, including empty files, with the `entity` whose job it would trigger."""
        list_files = partial(file_tasks.list_files, self.folder.uri)
        files = self._entries(since).mapInArrow(list_files, file_tasks.LISTING_SCHEMA)
        return _parse_file_metadata(files).filter(landed_since(since))

    def arrivals(self) -> DataFrame:
        """Return the listing as a streaming DataFrame that emits each non-empty file once per path."""
        # By default Spark skips files more than a week older than the latest file it has seen.
        reader = self.spark.readStream.format("binaryFile").options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files = reader.load(self.path, schema=schema).select(
            F.substr("path", F.lit(len(self.path) + 2)).alias("path"),
            F.col("length").alias("size_bytes"),
            F.unix_millis("modificationTime").alias("written_at"),
        )
        return _parse_file_metadata(files)

    def checksums(self) -> DataFrame:
        """Return the listing with each file's `sha256` checksum."""
        files = self._spread(self.listing())
        return files.mapInArrow(
            partial(file_tasks.hash_files, self.folder.uri),
            extend_schema(files.schema, sha256=STRING),
        )

    def copy_known_files(self, files: DataFrame, target: FileZone) -> int:
        """Copy the listed entity files byte for byte to their full paths in `target` and return the file count."""
        entity_files = files.filter("entity IS NOT NULL").select(
            "path", "size_bytes", full_path().alias("target_path")
        )
        target.folder.create()
        copy_files = partial(file_tasks.copy_files, self.folder.uri, target.folder.uri)
        return (
            self._spread(entity_files)
            .mapInArrow(copy_files, entity_files.schema)
            .count()
        )

    def _entries(self, since: date | None) -> DataFrame:
        """Return the zone's top-level entries, partitioned across cores, excluding batch dates before `since`."""
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no zone at {self.path}")
        partition_prefix = f"{BATCH_DATE}="
        min_partition = f"{BATCH_DATE}={since or ''}"
        names = [
            name
            for name in self.folder.names()
            if name != file_tasks.IN_PROGRESS_DIR
            and not partition_prefix <= name < min_partition
        ]
        entries = F.split(F.lit("/".join(names)), "/")
        return self.spark.range(len(names)).select(
            entries[F.col("id").cast("int")].alias("entry")
        )

    def _spread(self, files: DataFrame) -> DataFrame:
        """Repartition files round-robin within size buckets, so each core gets roughly the same number of bytes."""
        size_bucket = F.ceil(F.log2(F.col("size_bytes") + 1)).cast("int")
        bucket_window = Window.partitionBy(size_bucket).orderBy("path")
        numbered_df = files.withColumn(
            "turn", size_bucket + F.row_number().over(bucket_window)
        )
        return numbered_df.repartitionById(
            self.spark.sparkContext.defaultParallelism, "turn"
        ).drop("turn")


def rebuild_working_zone(
    landing: FileZone, path: str, files: DataFrame | None = None
) -> FileZone:
    """Replace the working zone's contents with the landing zone's entity files, optionally limited to `files`.

    Files are copied to a new, empty directory that replaces the previous run's once the copy is complete.
    """
    with VersionedFolder(landing.spark, path).refilling() as staging_path:
        working = FileZone(landing.spark, staging_path)
        copied_count = landing.copy_known_files(
            landing.listing() if files is None else files, working
        )
    log.info("copied %d files to %s", copied_count, working.path)
    return working


def full_path() -> Column:
    """Return an expression for a listed file's path within the working zone."""
    batch_date = F.col(BATCH_DATE).cast("string")
    return F.format_string(
        "batch_date=%s/file_id=%s/%s",
        batch_date,
        "file_id",
        _encode_file_name("file_name"),
    )


def _parse_file_metadata(files: DataFrame) -> DataFrame:
    batch_date, file_id, name, part_suffix = (
        F.regexp_extract("path", _FILE_PATH_PATTERN, group) for group in range(1, 5)
    )
    modified_date = F.date_from_unix_date(
        F.floor(F.col("written_at") / _DAY_MILLISECONDS).cast("int")
    )
    explicit_id = F.when(part_suffix == "", file_id.try_cast("bigint"))
    entity_by_file_name = F.create_map(
        *(
            F.lit(value)
            for entity in ENTITIES
            for value in (entity.file_name, entity.name)
        )
    )
    return files.select(
        F.coalesce(explicit_id, F.xxhash64("path", modified_date)).alias("file_id"),
        F.when(batch_date == "", modified_date)
        .otherwise(batch_date.cast("date"))
        .alias(BATCH_DATE),
        _decode_file_name(name).alias("file_name"),
        "size_bytes",
        F.try_element_at(entity_by_file_name, _decode_file_name(name)).alias("entity"),
        "path",
        "written_at",
    )


def _encode_file_name(column: str) -> Column:
    """URL-encode a file name column. Empty and dot-only names are not usable as paths, so prefix them with `%`."""
    return F.regexp_replace(F.url_encode(column), r"\A(\.*)\z", "%$1")


def _decode_file_name(name: Column) -> Column:
    return F.coalesce(
        F.try_url_decode(F.regexp_replace(name, r"\A%(\.*)\z", "$1")), name
    )
