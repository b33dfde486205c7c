"""The station dimension and its SCD Type 2 history.

Only complete snapshots, with both bike and dock counts, are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.stations import STATION_KEY
from spokehouse.operators.latest import latest
from spokehouse.operators.sequences import collapse_runs, with_row_number
from spokehouse.operators.versions import get_versions_as_of

ATTRIBUTES = ["name", "capacity", "latitude", "longitude"]


def extract_station_attributes(snapshots: DataFrame) -> DataFrame:
    """Select the station attributes from each complete snapshot."""
    complete = snapshots.where(F.col("capacity").isNotNull())
    return complete.select(
        *STATION_KEY, *ATTRIBUTES, F.col("snapshot_ts_utc").alias("updated_at")
    )


def latest_station_attributes(snapshots: DataFrame) -> DataFrame:
    """Return each station's name, capacity and coordinates from its latest complete snapshot."""
    return latest(extract_station_attributes(snapshots), STATION_KEY, "updated_at")


def build_station_versions(snapshots: DataFrame) -> DataFrame:
    """Build one version per period of unchanged station attributes, using event time.

    Unlike periodic snapshot jobs, this captures changes that are reverted between two runs.
    """
    return collapse_runs(
        extract_station_attributes(snapshots), STATION_KEY, "updated_at", ATTRIBUTES
    ).select(
        *STATION_KEY,
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        *ATTRIBUTES,
        F.col("rows").alias("snapshots"),
    )


def add_version_number(versions: DataFrame) -> DataFrame:
    """Add ``version_no``, which numbers each station's versions from 1."""
    non_key_columns = [name for name in versions.columns if name not in STATION_KEY]
    numbered = with_row_number(versions, STATION_KEY, "valid_from", "version_no")
    return numbered.select(
        *STATION_KEY, F.col("version_no").cast("int"), *non_key_columns
    )


def station_attributes_as_of(
    history: DataFrame, audit_times: Sequence[datetime]
) -> DataFrame:
    """Return every station's point-in-time attributes at each of ``audit_times``."""
    versions = get_versions_as_of(history, audit_times)
    return versions.select(
        "audit_time", *STATION_KEY, *ATTRIBUTES, "valid_from", "valid_to"
    )
