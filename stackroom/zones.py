"""Storage locations for a deployment's data zones."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stackroom.scratch import scratch_path
from stackroom.storage.catalog import Namespace


@dataclass(frozen=True)
class Zones:
    """The directories and namespaces of the data zones, in pipeline order."""

    landing: str
    working: str
    quarantine: str
    processed: str
    staging: Namespace
    warehouse: Namespace
    analytics: Namespace

    @classmethod
    def under(
        cls, root: str, landing: str | None = None, prefix: str = "stackroom"
    ) -> Zones:
        """Return zones under one root directory, with namespaces such as `<prefix>_warehouse`."""
        directories = {
            name: f"{root}/{name}" for name in ("working", "quarantine", "processed")
        }
        namespaces = {
            name: Namespace(f"{prefix}_{name}", f"{root}/{name}")
            for name in ("staging", "warehouse", "analytics")
        }
        return cls(landing=landing or f"{root}/landing", **directories, **namespaces)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Zones:
        """Return empty zones in the shared scratch directory, for a run whose output is temporary."""
        return cls.under(
            scratch_path(spark, "zones"), prefix=f"scratch_{uuid.uuid4().hex[:12]}"
        )
