"""Read untrusted landed CSV files and validate their records.

Spark's CSV source reads each multiline file in a single task, fails on very wide records, and accepts values the
format does not allow (`+1`, `1f`, a date without a time). Instead, files of any size are split into records by byte
range, and built-in functions split and cast the fields. Only gzip files are streamed by a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField

from stackroom.entities import (
    BATCH_DATE,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    SMALLINT,
    STRING,
    TIMESTAMP,
    Entity,
    extend_schema,
    build_schema,
)
from stackroom.frames import repartition_for_compute
from stackroom.sources import record_tasks
from stackroom.sources.landing import FileZone

cloudpickle.register_pickle_by_value(record_tasks)

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
QUARANTINE_SCHEMA = build_schema(
    file_id=BIGINT, batch_date=DATE, reason=STRING, bad_columns=STRING, record=STRING
)
SOURCE_COLUMNS = [BATCH_DATE, "file_id"]
RANGE_BYTES = 4 * 2**20

_SOURCE_SCHEMA = build_schema(batch_date=DATE, file_id=BIGINT)
_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'

# Accepted text format for each data type.
_INTEGER_PATTERN = r"-?\d+"
_TYPE_PATTERNS = {
    BIGINT: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    SMALLINT: _INTEGER_PATTERN,
    DOUBLE: r"-?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?",
    BOOLEAN: r"(?i:true|false)",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?",
}
_NON_FINITE_PATTERN = "NaN|-?Infinity"


def read_records(
    spark: SparkSession,
    zone_path: str,
    entity: Entity | None = None,
    range_bytes: int = RANGE_BYTES,
    files: DataFrame | None = None,
) -> DataFrame:
    """Read the raw text of each `record` in an entity's files in a zone, with its `batch_date` and `file_id`.

    If `entity` is None, all entities' files are read in one pass and the result includes an `entity` column.
    `files` restricts the read to a subset of the zone's listing. Each task reads about `range_bytes` at a time.
    """
    zone = FileZone(spark, zone_path)
    source_schema = (
        _SOURCE_SCHEMA if entity else extend_schema(_SOURCE_SCHEMA, entity=STRING)
    )
    entity_filter = (
        F.col("entity") == entity.name if entity else F.col("entity").isNotNull()
    )
    files = (
        (zone.listing() if files is None else files)
        .filter(entity_filter)
        .filter("size_bytes > 0")
    )
    offset_window = Window.partitionBy("path").orderBy("start")
    offsets_df = _find_split_offsets(
        zone, files.select(*source_schema.names, "path", "size_bytes"), range_bytes
    )
    splits_df = offsets_df.withColumn(
        "end", F.coalesce(F.lead("start").over(offset_window), "size_bytes")
    )
    read_splits = partial(
        record_tasks.read_pieces, zone.folder.uri, source_schema.names
    )
    records_df = repartition_for_compute(splits_df).mapInArrow(
        read_splits, extend_schema(source_schema, record=BinaryType())
    )
    return records_df.withColumn(
        "record", F.make_valid_utf8(F.col("record").cast("string"))
    )


def validate_records(
    df: DataFrame, entity: Entity, allow_non_finite: bool = False
) -> DataFrame:
    """Parse and cast the fields. Invalid records also get a `reason`, `bad_columns` and their raw text in `record`."""
    fields_df = df.withColumn(
        "fields",
        F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_FIELD_PATTERN), 1),
    )
    columns_df = fields_df.selectExpr(
        *SOURCE_COLUMNS,
        "record",
        f"size(fields) = {len(entity.columns)} AS _fits",
        *(
            f"get(fields, {index}) AS `{name}`"
            for index, name in enumerate(entity.columns)
        ),
    )
    passthrough_columns = [*SOURCE_COLUMNS, "record", "_fits"]
    unquoted_df = columns_df.selectExpr(
        *passthrough_columns, *map(_unquote_expr, entity.columns)
    )
    cast_columns = [
        column.name for column in entity.schema if column.dataType != STRING
    ]
    typed_df = unquoted_df.selectExpr(
        *passthrough_columns,
        *(f"`{name}` IS NOT NULL AS `_has_{name}`" for name in cast_columns),
        *(_cast_expr(column, allow_non_finite) for column in entity.schema),
    )
    failed_casts_sql = ", ".join(
        f"IF(`_has_{name}` AND `{name}` IS NULL, '{name}', NULL)"
        for name in cast_columns
    )
    validated_df = typed_df.selectExpr(
        "*", f"IF(_fits, concat_ws(',', {failed_casts_sql}), '') AS bad_columns"
    )
    reason = F.when(~F.col("_fits"), WRONG_WIDTH).when(
        F.col("bad_columns") != "", BAD_VALUE
    )
    record = F.when(reason.isNotNull(), F.col("record"))
    return validated_df.select(
        *SOURCE_COLUMNS,
        *entity.columns,
        reason.alias("reason"),
        "bad_columns",
        record.alias("record"),
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason", "bad_columns", "record")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").select(
        *QUARANTINE_SCHEMA.fieldNames()
    )


def _find_split_offsets(
    zone: FileZone, files: DataFrame, range_bytes: int
) -> DataFrame:
    """Return split `start` offsets: 0 for each file, plus the first record boundary in each later range that has one.

    Each byte range either resets the quote state to a fixed value, preserves it, or toggles it. A range's initial
    state is therefore the value from the most recent reset, flipped once for each toggling range since.
    """
    ranges_df = files.selectExpr(
        "*", f"explode(sequence(0, size_bytes - 1, {range_bytes})) AS cut"
    )
    scanned_df = repartition_for_compute(ranges_df).mapInArrow(
        partial(record_tasks.follow_quotes, zone.folder.uri, range_bytes),
        extend_schema(
            ranges_df.schema,
            first_ends=ArrayType(BIGINT),
            end_inside=ArrayType(BOOLEAN),
        ),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggles_df = scanned_df.withColumn(
        "swaps",
        F.expr("count_if(end_inside[0] AND NOT end_inside[1])").over(preceding_window),
    )
    last_reset = F.last(
        F.expr("IF(end_inside[0] = end_inside[1], int(end_inside[0]) - swaps, NULL)"),
        ignorenulls=True,
    )
    quote_state = (F.zeroifnull(last_reset.over(preceding_window)) + F.col("swaps")) % 2
    start = F.when(F.col("cut") == 0, 0).otherwise(
        F.get("first_ends", quote_state.cast("int"))
    )
    return toggles_df.select(*files.columns, start.alias("start")).filter(
        "start < size_bytes"
    )


def _unquote_expr(column: str) -> str:
    """Build SQL to unquote a CSV field. Quotes are stripped as bytes to avoid counting characters in long strings."""
    name = f"`{column}`"
    is_quoted = f"""startswith({name}, '"') AND endswith({name}, '"')"""
    unquoted = f"""replace(string(substring(binary({name}), 2, octet_length({name}) - 2)), '""', '"')"""
    return f"""CASE WHEN {name} IN ('', '""') THEN NULL WHEN {is_quoted} THEN {unquoted} ELSE {name} END AS {name}"""


def _cast_expr(column: StructField, allow_non_finite: bool) -> str:
    name = f"`{column.name}`"
    if column.dataType == STRING:
        return name
    value = f"try_cast({name} AS {column.dataType.simpleString()})"
    is_valid = rf"{name} RLIKE r'\A(?:{_TYPE_PATTERNS[column.dataType]})\z'"
    if column.dataType == DOUBLE:
        is_valid += f" AND abs({value}) < double('inf')"
        if allow_non_finite:
            is_valid += rf" OR {name} RLIKE r'\A(?:{_NON_FINITE_PATTERN})\z'"
    return f"IF({is_valid}, {value}, NULL) AS {name}"
