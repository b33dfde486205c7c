"""Batch and streaming readers for a directory of raw inputs."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import as_utc, instant, filter_since
from spokehouse.sources.files import Folder
from spokehouse.sources.schemas import RAW_SCHEMAS, RAW_TIME_COLUMNS

READINGS_TABLE = "station_snapshot"


@dataclass(frozen=True)
class Bookmark:
    """Tracks the readings a job has processed, as a ``revision`` of the table at ``origin``."""

    origin: str
    revision: int
    loaded_before: datetime | None = None

    def to_text(self) -> str:
        cutoff = self.loaded_before and as_utc(self.loaded_before).isoformat()
        return json.dumps([self.origin, self.revision, cutoff])

    @classmethod
    def from_text(cls, text: str) -> Bookmark:
        origin, revision, cutoff = json.loads(text)
        return cls(origin, revision, cutoff and datetime.fromisoformat(cutoff))


class Sources(Protocol):
    """Interface for reading raw tables, implemented by ``RawFolder`` and ``Warehouse``."""

    def has(self, name: str) -> bool:
        """Return whether a raw table exists."""

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a raw table, optionally filtered to rows at or after ``since``."""

    def bookmark(self) -> Bookmark:
        """Return a bookmark for the current revision of the readings."""

    def written_after(self, bookmark: Bookmark) -> DataFrame:
        """Read a superset of the readings added or updated after ``bookmark``, skipping other files."""


@dataclass(frozen=True)
class PointInTimeSources:
    """Sources with the readings table as of an earlier ``time``, used to replay a past run."""

    sources: Sources
    time: datetime

    def has(self, name: str) -> bool:
        return self.sources.has(name)

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        df = self.sources.read(name, since)
        return self._loaded(df) if name == READINGS_TABLE else df

    def bookmark(self) -> Bookmark:
        return replace(self.sources.bookmark(), loaded_before=self.time)

    def written_after(self, bookmark: Bookmark) -> DataFrame:
        return self._loaded(self.sources.written_after(bookmark))

    def _loaded(self, readings: DataFrame) -> DataFrame:
        return readings.where(F.col("loaded_at_utc") < instant(self.time))


@dataclass(frozen=True)
class RawFolder:
    """Stores each raw table as ``<name>.<file_format>``, either a single file or a directory.

    ``file_format`` is any self-describing Spark file format: ``parquet``, ``orc`` or ``json``
    (one object per line).
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path).has(self._entry(name))

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a raw table with its declared schema, optionally only rows at or after ``since``."""
        df = self._configure(self.spark.read, name).load(
            f"{self.path}/{self._entry(name)}"
        )
        return filter_since(df, RAW_TIME_COLUMNS.get(name), since)

    def bookmark(self) -> Bookmark:
        """Bookmark the latest file modification time. Incoming files must not be backdated."""
        path = f"{self.path}/{self._entry(READINGS_TABLE)}"
        files = self.spark.read.format("binaryFile").load(path)
        return Bookmark(
            path, files.agg(F.unix_micros(F.max("modificationTime"))).first()[0] or 0
        )

    def written_after(self, bookmark: Bookmark) -> DataFrame:
        mtime = F.col("_metadata.file_modification_time")
        return self.read(READINGS_TABLE).where(
            mtime > F.timestamp_micros(F.lit(bookmark.revision))
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a raw table as a stream that picks up files as they arrive."""
        reader = self._configure(self.spark.readStream, name)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self.path}/{{{self._entry(name)}}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).load(pattern)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a raw table that is stored as a directory."""
        path = f"{self.path}/{self._entry(name)}"
        microsecond_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        df.write.save(
            path, self.file_format, "append", timestampFormat=microsecond_format
        )

    def _entry(self, name: str) -> str:
        return f"{name}.{self.file_format}"

    def _configure(self, reader, name: str):
        return (
            reader.format(self.file_format)
            .schema(RAW_SCHEMAS[name])
            .option("timeZone", "UTC")
        )
