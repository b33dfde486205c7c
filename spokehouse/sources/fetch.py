"""Poll the station and weather APIs of multiple networks concurrently.

Responses are stored as received, even if malformed. Validation is left to the landing jobs, so
a poll can be reprocessed after a fix.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.schemas import NETWORK_LIST_SCHEMA, WEATHER_ARRAYS

# Each weather poll refetches the last two days, so observations replace earlier forecasts.
WEATHER_QUERY = {
    "hourly": ",".join(WEATHER_ARRAYS),
    "past_days": 2,
    "forecast_days": 1,
    "timezone": "UTC",
}
_REQUESTS_PER_TASK = 8
_RESPONSE_SCHEMA = (
    "network_id string, url string, asked_at bigint, body string, error string"
)


def read_networks(spark: SparkSession, path: str) -> DataFrame:
    """Read the networks to poll from a CSV file whose header matches ``NETWORK_LIST_SCHEMA``."""
    return spark.read.csv(
        path, NETWORK_LIST_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def build_station_requests(networks: DataFrame) -> DataFrame:
    return networks.select("network_id", F.col("stations_url").alias("url")).dropna()


def build_weather_requests(networks: DataFrame, service_url: str) -> DataFrame:
    """Build an hourly weather request for each network that has coordinates."""
    coords_query = F.format_string(
        "?latitude=%.4f&longitude=%.4f&", "latitude", "longitude"
    )
    url = F.concat(
        F.lit(service_url), coords_query, F.lit(urlencode(WEATHER_QUERY, safe=","))
    )
    networks_with_coords = networks.dropna(
        subset=["network_id", "latitude", "longitude"]
    )
    return networks_with_coords.select("network_id", url.alias("url"))


def fetch_polls(
    requests: DataFrame, tries: int = 5, timeout_s: float = 30, first_pause_s: float = 1
) -> DataFrame:
    """Fetch one poll per distinct ``network_id`` and ``url``.

    Each request is retried with exponential backoff until it returns valid JSON. If all attempts
    fail, ``body`` is the last response or null, and ``error`` describes the failure. Every action
    on the result resends the requests, so write it only once.
    """
    backoff_delays = [0, *(first_pause_s * 2**retry for retry in range(tries - 1))]

    def fetch_with_retries(url: str) -> tuple[int, str | None, str | None]:
        requested_at, body = time.time_ns() // 1000, None
        for delay in backoff_delays:
            time.sleep(delay)
            try:
                with urlopen(url, timeout=timeout_s) as response:
                    body = response.read().decode("utf-8-sig", errors="replace")
                json.loads(body)
                return requested_at, body, None
            except (OSError, HTTPException, ValueError) as exc:
                error = f"{type(exc).__name__}: {exc}"
        return requested_at, body, error

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                request_times, bodies, errors = zip(
                    *pool.map(fetch_with_retries, batch["url"])
                )
                yield batch.assign(asked_at=request_times, body=bodies, error=errors)

    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    distinct_requests = (
        requests.select("network_id", "url").distinct().repartition(num_partitions)
    )
    return distinct_requests.mapInPandas(fetch_partition, _RESPONSE_SCHEMA).select(
        F.xxhash64("network_id", "url", "asked_at").alias("poll_id"),
        "network_id",
        F.timestamp_micros("asked_at").alias("fetched_at"),
        "body",
        "error",
    )
