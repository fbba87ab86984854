"""Cleaning rules applied to records before they are loaded into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from stackroom.entities import Entity
from stackroom.functions.dates import parse_review_date
from stackroom.functions.text import clean_name, empty_to_null
from stackroom.operators.versions import get_latest_versions


def cleaned_columns(df: DataFrame, entity: Entity) -> list[Column | str]:
    """Return the entity's columns with names normalized, dates parsed and empty strings converted to null."""
    rules = {
        **dict.fromkeys(entity.name_columns, clean_name),
        **dict.fromkeys(entity.date_columns, parse_review_date),
    }
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return [
        (
            rules.get(name, empty_to_null)(name).alias(name)
            if name in string_cols
            else name
        )
        for name in entity.columns
    ]


def clean(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the warehouse cleaning rules to `df`. Cleaning is idempotent."""
    return df.select(cleaned_columns(df, entity))


def get_current_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the cleaned latest version of each record. Superseded versions are dropped before cleaning."""
    return clean(get_latest_versions(df, entity.key), entity)
