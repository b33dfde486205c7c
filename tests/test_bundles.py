import pytest

from spokehouse.operators.bundles import CHUNK_BYTES, bundle, explode_bundles
from spokehouse.sources.table import Table
from tests.builders import at, make_df
from tests.compare import rows


@pytest.mark.parametrize(("chunk_bytes", "count"), [(1, 24), (CHUNK_BYTES, 12)])
def test_bundle_round_trip_preserves_rows(spark, chunk_bytes, count):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    values = [(at("08:00:00.000001"), None), (None, 1), (None, None), (None, None)]
    keys = [
        (name, lat)
        for name in ("Å", "", None)
        for lat in (0.0, -0.0, float("nan"), None)
    ]
    schema = "name string, lat double, ts timestamp, bikes int"
    key_columns = ["name", "lat"]
    input_df = make_df(
        session, schema, [key + value for key in keys for value in values]
    )
    bundled_df = bundle(input_df.coalesce(1), key_columns, chunk_bytes)
    assert bundled_df.count() == count
    restored_df = explode_bundles(bundled_df, key_columns)
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, input_df.collect())
    )
