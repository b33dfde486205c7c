"""Versioned Parquet tables with atomic commits.

A plain Parquet overwrite deletes before it writes, so a failed job or a concurrent read can
expose a partial table. Instead, each change is written to a new directory and becomes visible
only when a numbered manifest listing the table's active directories is committed::

    <table>/data/<write id>/_part=2026-01-19/*.parquet
    <table>/versions/0000000007.json

A merge rewrites the partitions affected by its batch, while an upsert rewrites only the files
that contain matching keys. Files are never modified or deleted, so a DataFrame remains readable
after later commits. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.operators.bundles import bundle, explode_bundles
from spokehouse.operators.merge import upsert
from spokehouse.session import cached, run_concurrently, estimate_sort_partitions
from spokehouse.sources.files import Folder

# Spark's partition name for null values. Also holds all rows of an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_PARTITION_FRAGMENTS = 16
_PARTITION_COLUMN = "_part"
_EPOCH_MONDAY = date(1970, 1, 5)

# Cache of the latest version this process has seen per table. Version numbers are consecutive,
# so if the next one does not exist, the cached one is current and no directory listing is needed.
_last_seen_versions: dict[str, int] = {}

CommitMetadata = Mapping[str, str]
AuditFn = Callable[[DataFrame], None]
MergeFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A table's key, partitioning and sort order.

    A timestamp or date ``partition_by`` column is truncated to periods of ``days`` UTC days; any
    other column is partitioned by value. In ``order_by``, a leading minus means descending. With
    ``is_sorted``, files are written in key order. This costs a sort but improves compression,
    enables data skipping on the key, and lets a scan pre-aggregate each station before a shuffle.

    ``is_dense`` is for rows that compress so well that Spark would give each write task too many
    to sort. They are counted in an extra pass and range-partitioned based on the row count.

    ``steady`` lists the key and non-key columns that are mostly constant within a time series.
    """

    key: Sequence[str] = ()
    partition_by: str | None = None
    days: int = 1
    order_by: Sequence[str] = ()
    is_sorted: bool = False
    is_dense: bool = False
    steady: Sequence[str] = ()


@dataclass(frozen=True)
class _ManifestEntry:
    """The columns and partitions of a single write that are still active.

    If an upsert has replaced some of a partition's files, ``remaining`` lists the active ones.
    """

    number: int
    folder: str
    columns: dict[str, str]
    partitions: list[str]
    remaining: dict[str, list[str]] = field(default_factory=dict)

    def piece(self, partition: str) -> str:
        return f"{self.folder}/{_PARTITION_COLUMN}={partition}"

    def paths(self, partitions: Collection[str]) -> list[str]:
        selected = sorted(set(self.partitions).intersection(partitions))
        return [
            path
            for part in selected
            for path in self.remaining.get(part, [self.piece(part)])
        ]

    def without(self, excluded: Collection[str]) -> _ManifestEntry:
        partitions = [part for part in self.partitions if part not in excluded]
        remaining = {
            part: files
            for part, files in self.remaining.items()
            if part not in excluded
        }
        return replace(self, partitions=partitions, remaining=remaining)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    writes: list[_ManifestEntry] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)

    def file_name(self) -> str:
        return f"{self.number:010d}.json"

    def partitions(self) -> set[str]:
        return {part for entry in self.writes for part in entry.partitions}

    def paths(self, partitions: Collection[str]) -> list[str]:
        return [path for entry in self.writes for path in entry.paths(partitions)]

    def fragmented(self) -> set[str]:
        """Return the partitions that have enough fragments to need compaction."""
        fragment_counts = Counter(
            part for entry in self.writes for part in entry.partitions
        )
        return {
            part
            for part, count in fragment_counts.items()
            if count >= MAX_PARTITION_FRAGMENTS
        }


class MissingTableError(LookupError):
    """The table has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This write was discarded and can be retried."""


class Table:
    """A versioned Parquet table.

    Writes accept ``marks``: metadata, such as a batch ID, that is committed atomically with the
    data. A restarted job reads it to determine what has already been processed. The metadata
    persists until the whole table is replaced.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._versions = Folder(spark, f"{path}/versions")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def mark(self, name: str) -> str | None:
        return self._current().marks.get(name)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. The date range bounds the result size."""
        partitions_df = df.select(self._label(df).alias(_PARTITION_COLUMN)).distinct()
        rows = partitions_df.select(F.col(_PARTITION_COLUMN).cast("string")).collect()
        return {part or NULL_PARTITION for (part,) in rows}

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the table, optionally only rows at or after ``since``, pruning older partitions."""
        version = self._current()
        if since is None:
            return self._scan(version, version.partitions())
        day = clock.as_utc(since).date()
        min_partition = str(
            day - timedelta((day - _EPOCH_MONDAY).days % self.layout.days)
        )
        df = self._scan(
            version, {part for part in version.partitions() if part >= min_partition}
        )
        return df.where(self._time(df) >= clock.instant(since))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._scan(self._current(), partitions)

    def read_changed(self, after_version: int) -> DataFrame:
        """Read the current rows of every partition written to after ``after_version``."""
        version = self._current()
        entries = [entry for entry in version.writes if entry.number > after_version]
        return self._scan(
            version, {part for entry in entries for part in entry.partitions}
        )

    def read_written(self, after_version: int) -> DataFrame:
        """Read the rows added or updated after ``after_version``. May include unchanged rows."""
        version = self._current()
        changes = replace(
            version, writes=[e for e in version.writes if e.number > after_version]
        )
        return self._scan(changes, changes.partitions())

    def serve(self) -> DataFrame:
        """Read the table sorted by the layout's ``order_by`` columns, nulls last."""
        sort_cols = [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in self.layout.order_by
        ]
        return (
            self.read().orderBy(*sort_cols, *self.layout.key)
            if sort_cols
            else self.read()
        )

    def newest(self) -> datetime | None:
        """Return the maximum timestamp in the latest partition, or ``None`` for an empty table."""
        partitions = self._current().partitions() - {NULL_PARTITION}
        if not partitions:
            return None
        df = self.read_partitions({max(partitions)})
        return clock.collect_timestamp(df, F.max(self._time(df)))

    def superseded_paths(self) -> list[str]:
        """List unreferenced directories and files for a retention job to expire.

        In-progress writes are listed too, so call this only when the table has no active writer.
        """
        version = self._current()
        root = Folder(self.spark, self.path)
        referenced = {f"versions/{version.file_name()}"}
        referenced |= {
            entry.piece(part) for entry in version.writes for part in entry.partitions
        }
        referenced.update(version.paths(version.partitions()))
        file_globs = (
            f"{e.piece(part)}/*.parquet" for e in version.writes for part in e.remaining
        )
        patterns = f"data/*/{_PARTITION_COLUMN}=*", *file_globs, "versions/*.json"
        existing_paths = [name for pattern in patterns for name in root.names(pattern)]
        return [
            f"{self.path}/{name}" for name in existing_paths if name not in referenced
        ]

    def replace(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        audit: AuditFn | None = None,
    ) -> None:
        """Overwrite the table with ``df``, unless ``audit`` raises on the staged data."""
        empty_base = _TableVersion(self.version())
        entry = self._write(empty_base, self._arranged(df))
        if audit:
            audit(
                self._scan(
                    _TableVersion(entry.number, entry.columns, [entry]),
                    entry.partitions,
                )
            )
        self._commit(empty_base, entry, (), marks)

    def load(self, df: DataFrame) -> None:
        """Like ``replace``, for bulk history. ``df`` is rescanned, so it should be materialized.

        The ``steady`` columns are shuffled once per bundle of rows instead of once per row.
        """
        stable_cols = [name for name in self.layout.steady if name in df.columns]
        if not stable_cols:
            self.replace(df)
            return
        empty_base = _TableVersion(self.version())
        group_cols = [_PARTITION_COLUMN, *stable_cols]
        series_key = [
            _PARTITION_COLUMN,
            *(name for name in self.layout.key if name in stable_cols),
        ]
        bundles = bundle(df.withColumn(_PARTITION_COLUMN, self._label(df)), group_cols)
        # Pre-sorting the bundles makes the final row-level sort cheap.
        repartitioned_df = bundles.repartitionByRange(
            estimate_sort_partitions(df), *series_key
        )
        output_df = explode_bundles(
            repartitioned_df.sortWithinPartitions(series_key), group_cols
        ).select(*df.columns, _PARTITION_COLUMN)
        entry = self._write(
            empty_base,
            output_df.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.key),
        )
        self._commit(empty_base, entry, (), None)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append rows and compact any partitions that have too many fragments."""
        fragmented = self._current().fragmented()
        if fragmented:
            df = df.unionByName(self.read_partitions(fragmented))
        self.replace_partitions(fragmented, df, marks)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing any that have no rows in ``df``."""
        base = self._current()
        self._commit(base, self._write(base, self._arranged(df)), partitions, marks)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFn = upsert,
        marks: CommitMetadata | None = None,
    ) -> set[str]:
        """Merge a batch into the table, creating it if needed, and return the affected partitions.

        ``merge_fn(existing_df, batch_df, key)`` receives the existing rows of those partitions and
        returns their new contents. A key must always map to the same partition.
        """
        base = self._current()

        def write_merged(existing_df: DataFrame) -> _ManifestEntry:
            return self._write(
                base, self._arranged(merge_fn(existing_df, batch_df, self.layout.key))
            )

        if not base.number:
            entry = write_merged(self._no_rows(dict(batch_df.dtypes)))
            affected_partitions = set(entry.partitions)
        else:
            with cached(batch_df):
                affected_partitions = self.partitions_of(batch_df)
                entry = write_merged(self._scan(base, affected_partitions))
        self._commit(base, entry, affected_partitions, marks)
        return affected_partitions

    def upsert(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFn = upsert,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Upsert a batch into a time-partitioned table, at a cost that scales with the batch.

        ``merge_fn(matched_df, batch_df, key)`` receives only the existing rows whose keys are in
        the batch, and its result is written as a new fragment. Unmatched rows from the same files
        are written separately, so the fragment the next batch most likely overlaps stays small.
        """
        base, key = self._current(), list(self.layout.key)
        if not base.number:
            self.merge(batch_df, merge_fn, marks)
            return
        with cached(batch_df):
            affected_partitions = self.partitions_of(batch_df)
            keys_df = batch_df.select(*key)
            to_compact = affected_partitions & base.fragmented()
            rewrite_paths = self._files_holding(
                base, affected_partitions - to_compact, keys_df
            )
            rewrite_paths.update(base.paths(to_compact))
            existing_df = self._read(base, rewrite_paths)
            matched_df = existing_df.join(keys_df, key, "left_semi").select(
                existing_df.columns
            )
            outputs = [merge_fn(matched_df, batch_df, key)]
            if rewrite_paths:
                outputs.append(
                    existing_df.join(keys_df, key, "left_anti").select(
                        existing_df.columns
                    )
                )
            jobs = (partial(self._write, base, self._arranged(df)) for df in outputs)
            new_entry, *copied_entries = run_concurrently(self.spark, *jobs)
        # Rows copied unchanged keep their source version so that incremental reads can skip them.
        folders = set(map(_get_write_folder, rewrite_paths))
        source_version = max(
            (e.number for e in base.writes if e.folder in folders), default=0
        )
        retained_entries = [
            self._retire(e.without(to_compact), rewrite_paths) for e in base.writes
        ]
        entries = [
            *retained_entries,
            *(replace(e, number=source_version) for e in copied_entries),
        ]
        self._commit(replace(base, writes=entries), new_entry, (), marks)

    def _files_holding(
        self, base: _TableVersion, partitions: Collection[str], keys_df: DataFrame
    ) -> set[str]:
        """Find files in ``partitions`` with matching keys, scanning from the earliest key time."""
        if not base.paths(partitions):
            return set()
        existing_df = self._scan(base, partitions)
        key = list(self.layout.key)
        min_ts = clock.collect_timestamp(keys_df, F.min(self._time(keys_df)))
        file_col = F.substring_index(F.input_file_name(), "/", -4).alias("_file")
        file_keys_df = existing_df.where(
            self._time(existing_df) >= clock.instant(min_ts)
        ).select(*key, file_col)
        matched_files_df = (
            file_keys_df.join(keys_df, key, "left_semi").select("_file").distinct()
        )
        return {name for (name,) in matched_files_df.collect()}

    def _retire(self, entry: _ManifestEntry, files: set[str]) -> _ManifestEntry:
        fragments = {name.rpartition("/")[0] for name in files}
        root = Folder(self.spark, self.path)
        remaining = dict(entry.remaining)
        for part in entry.partitions:
            if entry.piece(part) in fragments:
                active_files = remaining.get(part) or root.names(
                    f"{entry.piece(part)}/*.parquet"
                )
                remaining[part] = [name for name in active_files if name not in files]
        empty_partitions = [part for part, names in remaining.items() if not names]
        return replace(entry, remaining=remaining).without(empty_partitions)

    def _time(self, df: DataFrame) -> Column:
        col_name = self.layout.partition_by
        return (
            clock.midnight(col_name)
            if dict(df.dtypes)[col_name] == "date"
            else F.col(col_name)
        )

    def _label(self, df: DataFrame) -> Column:
        col_name = self.layout.partition_by
        if col_name is None:
            return F.lit(None).cast("date")
        if dict(df.dtypes)[col_name] not in ("timestamp", "date"):
            return F.col(col_name)
        day = clock.utc_date(self._time(df))
        return F.date_sub(
            day, F.pmod(F.datediff(day, F.lit(_EPOCH_MONDAY)), F.lit(self.layout.days))
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and cluster by it, splitting large partitions across tasks."""
        output_df = df.withColumn(_PARTITION_COLUMN, self._label(df))
        if self.layout.is_dense:
            output_df = output_df.repartitionByRange(
                estimate_sort_partitions(df), _PARTITION_COLUMN, *self.layout.key
            )
        elif self.layout.partition_by:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if self.layout.is_sorted:
            output_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, *self.layout.key
            )
        return output_df

    def _write(self, base: _TableVersion, df: DataFrame) -> _ManifestEntry:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        partition_dirs = Folder(self.spark, f"{self.path}/{folder}").names(
            f"{_PARTITION_COLUMN}=*"
        )
        partitions = [name.partition("=")[2] for name in partition_dirs]
        return _ManifestEntry(
            base.number + 1, folder, dict(df.drop(_PARTITION_COLUMN).dtypes), partitions
        )

    def _scan(self, version: _TableVersion, partitions: Collection[str]) -> DataFrame:
        return self._read(version, version.paths(partitions))

    def _read(self, version: _TableVersion, paths: Collection[str]) -> DataFrame:
        if not version.number:
            raise MissingTableError(f"No table at {self.path}")
        schemas = {
            entry.folder: ", ".join(
                f"`{name}` {dtype}" for name, dtype in entry.columns.items()
            )
            for entry in version.writes
        }
        paths_by_schema = {}
        for path in sorted(paths):
            paths_by_schema.setdefault(schemas[_get_write_folder(path)], []).append(
                f"{self.path}/{path}"
            )
        dfs = [
            _align_to_schema(
                self.spark.read.schema(schema).parquet(*paths), version.columns
            )
            for schema, paths in paths_by_schema.items()
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._no_rows(version.columns)

    def _no_rows(self, columns: Mapping[str, str]) -> DataFrame:
        return _align_to_schema(self.spark.range(1).limit(0).drop("id"), columns)

    def _current(self) -> _TableVersion:
        last_seen = _last_seen_versions.get(self.path, 0)
        file_name, next_file_name = (
            _TableVersion(n).file_name() for n in (last_seen, last_seen + 1)
        )
        if self._versions.has(next_file_name) or not self._versions.has(file_name):
            file_name = self._versions.last_name("*.json")
        if file_name is None:
            return _TableVersion()
        manifest = json.loads(self._versions.read_text(file_name))
        _last_seen_versions[self.path] = manifest["number"]
        return _TableVersion(
            **{
                **manifest,
                "writes": [_ManifestEntry(**entry) for entry in manifest["writes"]],
            }
        )

    def _commit(
        self,
        base: _TableVersion,
        new_entry: _ManifestEntry,
        replaced_partitions: Collection[str],
        marks: CommitMetadata | None,
    ) -> None:
        # Remove dropped columns from older entries so re-adding a name cannot restore stale values.
        retained_entries = [
            replace(
                entry.without(replaced_partitions),
                columns={
                    name: dtype
                    for name, dtype in entry.columns.items()
                    if name in new_entry.columns
                },
            )
            for entry in base.writes
        ]
        entries = [
            entry for entry in (*retained_entries, new_entry) if entry.partitions
        ]
        version = _TableVersion(
            new_entry.number,
            new_entry.columns,
            entries,
            {**base.marks, **(marks or {})},
        )
        try:
            self._versions.publish_text(
                version.file_name(), json.dumps(asdict(version))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{self.path} changed during the write") from exc
        _last_seen_versions[self.path] = version.number


def _get_write_folder(path: str) -> str:
    return path.partition(f"/{_PARTITION_COLUMN}=")[0]


def _align_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast rows with an older schema to the current one, filling missing columns with nulls."""
    if df.dtypes == list(columns.items()):
        return df
    existing_cols = set(df.columns)
    exprs = {
        name: F.col(name) if name in existing_cols else F.lit(None) for name in columns
    }
    return df.select(
        *(exprs[name].cast(dtype).alias(name) for name, dtype in columns.items())
    )
