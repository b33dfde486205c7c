"""The scheduled warehouse build: two views, two hourly tables and five dashboard tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.models import hourly, marts, rides, staging
from spokehouse.plans import incremental
from spokehouse.plans.ingest import STATION_FEED, IngestReport, ingest_polls
from spokehouse.plans.newest import NewestReadings
from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.raw import Sources
from spokehouse.sources.table import CommitMetadata

log = logging.getLogger(__name__)

SOURCES = ("station_snapshot", "weather_hourly")

# Intermediate model that is built whenever a selected model needs it. Excluded from reports.
DIGEST = "station_digest"

# Commit metadata key set on a table when a quality gate excluded some of its networks.
HELD_BACK = "held_back"

Reader = Callable[[str, datetime | None], DataFrame]


@dataclass(frozen=True)
class Model:
    """A transformation, its input sources or models, and its materialization strategy.

    If ``window_days`` is set, the transform also receives the as-of time, and its first input is
    limited to that window. A table with a ``lookback`` is updated incrementally; other tables are
    fully overwritten.
    """

    transform: Callable[..., DataFrame]
    inputs: Sequence[str]
    is_view: bool = False
    lookback: incremental.Lookback | None = None
    window_days: int | None = None

    def compute(
        self, read: Reader, as_of: datetime, since: datetime | None = None
    ) -> DataFrame:
        if self.window_days is None:
            return self.transform(*(read(name, since) for name in self.inputs))
        window_start = clock.first_hour_in_window(as_of, self.window_days)
        windowed_df = read(self.inputs[0], max(window_start, since or window_start))
        other_dfs = [read(name, since) for name in self.inputs[1:]]
        return self.transform(windowed_df, *other_dfs, as_of, self.window_days)


def _build_full_digest(snapshots: DataFrame) -> DataFrame:
    """Build the digest for a full overwrite. Only incremental updates need per-day rows."""
    digest = marts.station_digest(snapshots, by_day=False)
    return digest.withColumn("date", clock.utc_date("snapshot_ts_utc"))


MODELS = {
    "stg_station_snapshot": Model(
        staging.stage_snapshots, ["station_snapshot"], is_view=True
    ),
    "stg_weather_hourly": Model(
        staging.stage_weather, ["weather_hourly"], is_view=True
    ),
    "bikes_docked_hourly": Model(
        hourly.bikes_docked_hourly,
        ["stg_station_snapshot"],
        lookback=incremental.DOCKED_LOOKBACK,
    ),
    "bikes_moved_hourly": Model(
        rides.bikes_moved_hourly,
        ["bikes_docked_hourly"],
        lookback=incremental.MOVED_LOOKBACK,
    ),
    DIGEST: Model(_build_full_digest, ["stg_station_snapshot"]),
    "station_status_current": Model(marts.station_status_current, [DIGEST]),
    "station_problem_summary": Model(
        marts.station_problem_summary,
        ["bikes_docked_hourly", DIGEST],
        window_days=marts.RECENT_DAYS,
    ),
    "hourly_ride_trend": Model(
        marts.hourly_ride_trend, ["bikes_moved_hourly"], window_days=marts.RECENT_DAYS
    ),
    "rides_by_day_of_week": Model(
        marts.rides_by_day_of_week,
        ["bikes_moved_hourly"],
        window_days=marts.RECENT_DAYS,
    ),
    "daily_weather_rides": Model(
        marts.daily_weather_rides,
        ["bikes_moved_hourly", "stg_weather_hourly"],
        lookback=incremental.DAILY_LOOKBACK,
        window_days=marts.DAILY_HISTORY_DAYS,
    ),
}
PUBLISHED = [name for name in MODELS if name != DIGEST]


def upstream(name: str) -> set[str]:
    """Return all models and sources that ``name`` depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


def select_models(patterns: Collection[str] = ()) -> list[str]:
    """Return the published models matching ``patterns``, or all of them if none are given.

    ``+name`` also selects upstream models, and ``name+`` also selects downstream models.
    """
    selected = set()
    for pattern in patterns:
        name = pattern.strip("+")
        if name not in PUBLISHED:
            raise ValueError(
                f"Unknown model {name!r}; choose from {', '.join(PUBLISHED)}"
            )
        selected.add(name)
        if pattern.startswith("+"):
            selected |= upstream(name)
        if pattern.endswith("+"):
            selected |= {other for other in MODELS if name in upstream(other)}
    return [name for name in PUBLISHED if name in selected or not patterns]


def group_by_dependency_layer(names: Collection[str]) -> list[list[str]]:
    """Sort models topologically into layers, with each model after all of its dependencies."""
    ready = [name for name in names if upstream(name).isdisjoint(names)]
    return (
        [
            ready,
            *group_by_dependency_layer([name for name in names if name not in ready]),
        ]
        if names
        else []
    )


@dataclass(frozen=True)
class Build:
    """Builds the models in ``warehouse`` from the raw tables in ``sources``, as of a given time.

    An incremental rides update reads only its lookback window, so each station's first hour has
    no previous hour to compare with and rides are undercounted. ``exact_rides`` avoids this by
    also storing each station's last reading before the window.
    """

    warehouse: Warehouse
    sources: Sources
    as_of: datetime
    full_refresh: bool = False
    exact_rides: bool = False

    def run(self, select: Collection[str] = ()) -> None:
        """Bring the selected models up to date.

        Rerunning an interrupted build with the same settings skips the tables it already
        committed. Updating them twice would shift their lookback windows and change the result.
        """
        last_build = self.warehouse["last_build"]
        names = select_models(select)
        if any(DIGEST in MODELS[name].inputs for name in names):
            names.append(DIGEST)
        settings = {
            "number": last_build.version() + 1,
            "as_of": clock.as_utc(self.as_of).isoformat(),
            "full_refresh": self.full_refresh,
            "exact_rides": self.exact_rides,
            "models": names,
        }
        build_id = json.dumps(settings)
        pending = [
            name
            for name in names
            if MODELS[name].is_view or self.warehouse[name].mark("build") != build_id
        ]
        if committed := sorted(set(names) - set(pending)):
            log.info(
                "Resuming a stopped build, which had finished %s", ", ".join(committed)
            )
        for layer in group_by_dependency_layer(pending):
            jobs = [
                partial(self.store, name, self.read, {"build": build_id})
                for name in layer
            ]
            run_concurrently(self.warehouse.spark, *jobs)
        columns = {name: F.lit(value) for name, value in settings.items()}
        last_build.replace(
            self.warehouse.spark.range(0, 1, 1, 1).withColumns(columns).drop("id")
        )

    def store(
        self, name: str, read: Reader, metadata: CommitMetadata | None = None
    ) -> None:
        """Register, overwrite or incrementally update one model, loading inputs with ``read``.

        A table with previously excluded networks is fully rebuilt; otherwise those networks would
        be restored for the lookback window only. The ``HELD_BACK`` flag propagates downstream.
        """
        model = MODELS[name]
        compute = partial(model.compute, read, self.as_of)
        if any(map(self._lacks_networks, model.inputs)):
            metadata = {**(metadata or {}), HELD_BACK: "by an input"}
        needs_rebuild = self.full_refresh or self._lacks_networks(name)
        if model.is_view:
            compute().createOrReplaceTempView(name)
        elif name == DIGEST and self.sources == self.warehouse and not needs_rebuild:
            incremental.update_digest(self.warehouse, metadata)
        elif model.lookback is None or needs_rebuild:
            self.warehouse[name].replace(compute(), metadata)
        elif self.exact_rides and model.transform is rides.bikes_moved_hourly:
            args = self.warehouse, name, self.sources
            incremental.update_with_prior_hour(
                *args, _compute_exact_rides, model.lookback, metadata
            )
        else:
            incremental.update(
                self.warehouse[name], compute, model.lookback, marks=metadata
            )
        log.info("Built %s", name)

    def _lacks_networks(self, name: str) -> bool:
        is_materialized = name in MODELS and not MODELS[name].is_view
        return is_materialized and self.warehouse[name].mark(HELD_BACK) is not None

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a source, view or materialized model, optionally starting at ``since``."""
        if name not in MODELS:
            return self.sources.read(name, since)
        if MODELS[name].is_view:
            return MODELS[name].compute(self.read, self.as_of, since)
        return self.warehouse.read(name, since)

    def row_counts(self, select: Collection[str] = ()) -> DataFrame:
        """Return the ``row_count`` of each selected ``model``, read from its table or view."""
        counts = [
            self.read(name).agg(
                F.lit(name).alias("model"), F.count("*").alias("row_count")
            )
            for name in select_models(select)
        ]
        return reduce(DataFrame.union, counts)


def _compute_exact_rides(readings: DataFrame, since: datetime | None) -> DataFrame:
    return rides.to_ride_estimates(rides.hourly_flows(readings, since))


def register_views(warehouse: Warehouse) -> None:
    """Register temp views for each table's current version and its staging model, if any."""
    table_dfs = {name: warehouse.read(name) for name in warehouse.tables()}
    staging_dfs = {
        name: model.transform(table_dfs[model.inputs[0]])
        for name, model in MODELS.items()
        if model.is_view and model.inputs[0] in table_dfs
    }
    for name, df in (table_dfs | staging_dfs).items():
        df.createOrReplaceTempView(name)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-network row counts and sums of the three incremental tables to reconcile runs."""
    measures = {
        "docked": ("bikes_docked_hourly", "bikes_docked"),
        "moved": ("bikes_moved_hourly", "bikes_moved_estimate"),
        "daily": ("daily_weather_rides", "rides"),
    }
    measure_dfs = [
        warehouse.read(table).select(
            F.lit(label).alias("model"),
            "network_id",
            F.col(measure).cast("long").alias("value"),
        )
        for label, (table, measure) in measures.items()
    ]
    grouped = reduce(DataFrame.union, measure_dfs).groupBy("model", "network_id")
    return grouped.agg(F.count("*").alias("row_count"), F.sum("value").alias("total"))


def run_polling_cycle(warehouse: Warehouse, polls: DataFrame) -> IngestReport:
    """Ingest pending station polls, then overwrite the current-status table."""
    report = ingest_polls(warehouse, STATION_FEED, polls)
    latest_readings = NewestReadings(warehouse["newest_readings"], warehouse).advance()
    warehouse["station_status_current"].replace(
        marts.station_status_current(latest_readings)
    )
    return report
