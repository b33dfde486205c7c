"""Approximate quantiles and distinct counts for groups too large to hold in memory.

Each task summarises its rows in a fixed-size sketch, and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import (
    STATION_KEY,
    bikes_docked,
    in_service,
    is_unavailable,
)
from spokehouse.models.marts import get_hourly_rides

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog precision: 2**SKETCH_BITS registers keep the standard error under 1 percent.
SKETCH_BITS = 14


def occupancy_quantiles(
    snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p10, p50 and p90 occupancy of in-service snapshots by network and hour of day."""
    occupancy = bikes_docked() / F.col("capacity")
    quantiles = F.percentile_approx(occupancy, [0.1, 0.5, 0.9], accuracy)
    return (
        snapshots.where(in_service())
        .groupBy(
            "network_id", clock.hour_of_day("snapshot_ts_utc").alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("snapshots"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )


def pooled_ride_trend(
    bikes_moved: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute min, max and approximate p50 and p99 hourly rides by hour of day across networks."""
    quantiles = F.percentile_approx("rides", [0.5, 0.99], accuracy)
    by_hour = get_hourly_rides(bikes_moved).groupBy("hour_of_day")
    return by_hour.agg(
        F.count("*").alias("sample_count"),
        F.min("rides").alias("min_rides"),
        F.max("rides").alias("max_rides"),
        quantiles[0].alias("median_rides"),
        quantiles[1].alias("p99_rides"),
    )


def active_stations(snapshots: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts of active and of empty or full stations.

    Snapshots are scanned once; the 7-day counts come from the union of the daily sketches.
    """
    key_hash = F.xxhash64(*STATION_KEY)
    day = F.col("day")
    daily_sketches = snapshots.groupBy(
        clock.utc_date("snapshot_ts_utc").alias("day")
    ).agg(
        F.count("*").alias("snapshots"),
        F.hll_sketch_agg(key_hash, bits).alias("active"),
        F.hll_sketch_agg(F.when(in_service() & is_unavailable(), key_hash), bits).alias(
            "problem"
        ),
    )

    def get_daily_value(value):
        return F.max(F.when(day == F.col("date"), value))

    metrics = ("active", "problem")
    return (
        daily_sketches.withColumn(
            "date", F.explode(F.sequence(day, F.date_add(day, 6)))
        )
        .groupBy("date")
        .agg(
            get_daily_value(F.col("snapshots")).alias("snapshots"),
            *(
                get_daily_value(F.hll_sketch_estimate(m)).alias(f"{m}_stations")
                for m in metrics
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(m)).alias(f"{m}_stations_7d")
                for m in metrics
            ),
        )
        .where(F.col("snapshots").isNotNull())
    )
