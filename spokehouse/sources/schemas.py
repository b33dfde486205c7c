"""Explicit schemas for the raw tables and feed responses. Schema inference is never used."""

_READING_SCHEMA = (
    "network_id string, station_id string, snapshot_ts_utc timestamp, free_bikes int, "
    "empty_slots int, name string, lat double, lon double"
)
_POLL_SCHEMA = "poll_id bigint, network_id string, fetched_at timestamp, body string"

RAW_SCHEMAS = {
    "station_snapshot": f"{_READING_SCHEMA}, source string, loaded_at_utc timestamp",
    "weather_hourly": (
        "network_id string, ts_utc timestamp, temp_c double, precip_mm double, wind_mps double, "
        "rel_humidity_pct int, pressure_hpa double, cloud_cover_pct int, loaded_at_utc timestamp"
    ),
    "station_polls": _POLL_SCHEMA,
    "weather_polls": _POLL_SCHEMA,
    "station_batches": f"batch_id bigint, {_READING_SCHEMA}, received_at timestamp",
    "repair_tickets": (
        "ticket_id bigint, network_id string, station_id string, opened_at timestamp, "
        "closed_at timestamp, cause string"
    ),
    "truck_depots": "depot_id bigint, network_id string, name string, lat double, lon double",
}

# Tables maintained externally by an operator. Loaded in full, and treated as empty if missing.
OPTIONAL_TABLES = ("repair_tickets", "truck_depots")

# Schema for the list of networks to poll.
NETWORK_LIST_SCHEMA = (
    "network_id string, stations_url string, latitude double, longitude double"
)

# The timestamp column used to filter each raw table by time.
RAW_TIME_COLUMNS = {
    "station_snapshot": "snapshot_ts_utc",
    "weather_hourly": "ts_utc",
    "station_polls": "fetched_at",
    "weather_polls": "fetched_at",
    "station_batches": "received_at",
    "repair_tickets": "opened_at",
}

# The columns of a station reading that a correction may overwrite.
READING_VALUES = ["free_bikes", "empty_slots", "name", "lat", "lon"]

# The source label for newly inserted readings, and the placeholder for a missing station ID.
DEFAULT_SOURCE = "bikefeed"
MISSING_STATION_ID = "None"

# Maps each array in a weather response to its target column name and type.
WEATHER_ARRAYS = {
    "temperature_2m": ("temp_c", "double"),
    "precipitation": ("precip_mm", "double"),
    "wind_speed_10m": ("wind_mps", "double"),
    "relative_humidity_2m": ("rel_humidity_pct", "int"),
    "pressure_msl": ("pressure_hpa", "double"),
    "cloud_cover": ("cloud_cover_pct", "int"),
}
WEATHER_MEASURES = [column for column, _ in WEATHER_ARRAYS.values()]

STATION_RESPONSE_SCHEMA = """struct<network: struct<
    updated_at: string,
    stations: array<struct<
        id: string, name: string, latitude: double, longitude: double,
        free_bikes: int, empty_slots: int, extra: struct<slots: int>>>>>"""

WEATHER_RESPONSE_SCHEMA = f"""struct<
    hourly_units: struct<wind_speed_10m: string>,
    hourly: struct<
        time: array<string>, {", ".join(f"{name}: array<double>" for name in WEATHER_ARRAYS)}>>"""
