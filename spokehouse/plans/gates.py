"""A full build with quality gates: a failed check blocks the data from all downstream models.

Checks are evaluated per network, so one city's broken feed does not block the other cities'
dashboards. All networks still share the same jobs; failing ones are removed with an anti join.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.checks import count_failures
from spokehouse.plans.build import (
    HELD_BACK,
    MODELS,
    PUBLISHED,
    SOURCES,
    Build,
    group_by_dependency_layer,
    upstream,
)
from spokehouse.plans.quality import CHECKS
from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import materialize, run_concurrently
from spokehouse.sources.raw import Sources

# Maps each checked source or model to a DataFrame with a ``failed`` flag per network.
GateResults = Mapping[str, DataFrame]


def build_with_gates(
    warehouse: Warehouse, sources: Sources, as_of: datetime
) -> DataFrame:
    """Build and test all models, reporting ``passed``, ``failed`` or ``skipped`` per network.

    A model that fails its own checks is still written so that it can be inspected. A skipped
    network is excluded from the model until the next build restores its full history.
    """
    build = Build(warehouse, sources, as_of, full_refresh=True)
    verdicts = {}
    for layer in group_by_dependency_layer([*SOURCES, *MODELS]):
        jobs = [partial(_build_and_test, build, name, verdicts) for name in layer]
        results = zip(layer, run_concurrently(warehouse.spark, *jobs))
        verdicts |= {name: verdict for name, verdict in results if verdict is not None}
    return warehouse.publish("gate_report", _summarize_statuses(verdicts))


def _build_and_test(build: Build, name: str, verdicts: GateResults) -> DataFrame | None:
    upstream_verdicts = {
        gate: df for gate, df in verdicts.items() if gate in upstream(name)
    }
    read = partial(_read_passing_networks, build, upstream_verdicts)
    if name in MODELS:
        all_passed = (
            reduce(DataFrame.union, upstream_verdicts.values())
            .where("failed")
            .isEmpty()
        )
        build.store(name, read, None if all_passed else {HELD_BACK: "by a gate"})
    if name not in CHECKS:
        return None
    failure_counts = count_failures(read(name, None), CHECKS[name], by=["network_id"])
    verdict = failure_counts.groupBy("network_id").agg(
        (F.sum("failures") > 0).alias("failed")
    )
    return materialize(verdict, "verdicts")


def _read_passing_networks(
    build: Build, verdicts: GateResults, name: str, since: datetime | None
) -> DataFrame:
    """Read an input, excluding networks that failed any gate in ``verdicts``."""
    df = build.read(name, since)
    is_materialized = name in MODELS and not MODELS[name].is_view
    applied_gates = upstream(name) if is_materialized else set()
    failed_dfs = [
        v.where("failed") for gate, v in verdicts.items() if gate not in applied_gates
    ]
    if not failed_dfs:
        return df
    # The gate results are materialized, so Spark knows their size. It broadcasts them when they
    # are small, and otherwise splits the skewed partition of a large network.
    return df.join(reduce(DataFrame.union, failed_dfs), "network_id", "left_anti")


def _summarize_statuses(verdicts: GateResults) -> DataFrame:
    failure_dfs = [
        verdict.select("network_id", F.when(F.col("failed"), name).alias("failure"))
        for name, verdict in verdicts.items()
    ]
    by_network = reduce(DataFrame.union, failure_dfs).groupBy("network_id")
    status_structs = [
        F.struct(
            F.lit(name).alias("model"),
            F.when(
                F.arrays_overlap("failures", F.lit(sorted(upstream(name)))), "skipped"
            )
            .when(F.array_contains("failures", name), "failed")
            .otherwise("passed")
            .alias("status"),
        )
        for name in PUBLISHED
    ]
    network_failures = by_network.agg(F.collect_set("failure").alias("failures"))
    return network_failures.select("network_id", F.inline(F.array(*status_structs)))
