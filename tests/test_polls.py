"""Test poll decoding and fetching. All responses, including malformed ones, are synthetic."""

from urllib.parse import parse_qs, urlsplit

import pytest

from spokehouse.sources import fetch
from spokehouse.sources.raw import RawFolder
from spokehouse.sources.schemas import NETWORK_LIST_SCHEMA, WEATHER_ARRAYS
from tests.builders import at, make_df, poll, make_raw_df, station_body
from tests.compare import rows

HOURS = ["2026-01-12T07:00", "2026-01-12T08:00", "2026-01-12T09:00"]


def make_raw_polls(spark, bodies):
    return make_raw_df(
        spark,
        "station_polls",
        (poll(i, "08:00", body) for i, body in enumerate(bodies)),
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_raw_files_round_trip_in_every_format(spark, tmp_path, file_format):
    polls = [poll(1, "08:00:00.000001", '{\n"a": "é"}'), poll(2, "09:00", None)]
    folder = RawFolder(spark, str(tmp_path), file_format)
    folder.append("station_polls", make_raw_df(spark, "station_polls", polls))
    assert rows(folder.read("station_polls")) == [tuple(row.values()) for row in polls]
    assert rows(folder.read("station_polls", since=at("09:00")), "poll_id") == [(2,)]


def test_unreachable_feed_returns_poll_with_null_body(spark, tmp_path):
    body = station_body(None, {"id": "a"})
    (tmp_path / "up.json").write_text(body)
    feeds = [
        (name, (tmp_path / f"{name}.json").as_uri()) for name in ("up", "up", "down")
    ]
    requests_df = make_df(spark, "network_id string, url string", feeds)
    polls_df = fetch.fetch_polls(requests_df, tries=3, first_pause_s=0.01)
    assert rows(polls_df, "network_id", "body") == [("down", None), ("up", body)]


def test_weather_is_requested_for_each_network_with_coordinates(spark):
    networks_df = make_df(
        spark, NETWORK_LIST_SCHEMA, [("a", None, 50.5, -0.0001), ("b", "x", None, 1.0)]
    )
    [(network_id, url)] = rows(
        fetch.build_weather_requests(networks_df, "https://weather.example/hourly")
    )
    params = parse_qs(urlsplit(url).query)
    assert (network_id, params["latitude"], params["longitude"]) == (
        "a",
        ["50.5000"],
        ["-0.0001"],
    )
    assert params["hourly"][0].split(",") == list(WEATHER_ARRAYS)
    assert params["timezone"] == ["UTC"]
