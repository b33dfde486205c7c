import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import arrays
from spokehouse.llm.exchange import Exchange
from tests.llm.corpus import words_of

fast_settings = settings(
    deadline=None, database=None, max_examples=150, derandomize=True
)
TEXTS = st.lists(st.none() | st.text("ab\0é \n", max_size=40), max_size=6)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_hashes_map_one_to_one_to_ngrams(texts, ngram_size):
    word_hashes = arrays.hash_words(
        pa.array(["skipped", *texts], pa.string())[1:], arrays.NOT_WHITESPACE
    )
    ngram_hashes = arrays.hash_ngrams(word_hashes, ngram_size, keep_short=True)
    expected = [
        [
            tuple(row[i : i + ngram_size])
            for i in range(max(len(row) - ngram_size + 1, bool(row)))
        ]
        for row in map(words_of, texts)
    ]
    assert ngram_hashes.lengths().tolist() == [len(row) for row in expected]
    assert_one_to_one(ngram_hashes.values.tolist(), sum(expected, []))
    assert ngram_hashes.distinct().lengths().tolist() == [
        len(set(row)) for row in expected
    ]


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    text = (
        "aaaaaaaabbbbbbbb, bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbc aaaaaaaa aaaaaaaabbbbbbbb"
    )
    hashes = arrays.hash_words(pa.array([text]), arrays.ALPHANUMERIC).values.tolist()
    assert_one_to_one(hashes, re.findall(r"\w+", text))


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_connected_components_match_naive_label_propagation(edges):
    expected = list(range(12))
    for src, dst in edges * 12:
        expected[src] = expected[dst] = min(expected[src], expected[dst])
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert arrays.label_connected_components(12, src, dst).tolist() == expected


def test_slices_by_weight_isolates_oversized_element():
    slices = arrays.slices_by_weight(np.array([2, 3, 9, 1, 4, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("fan_out", [3, 512])
def test_exchange_groups_records_by_bucket_for_any_fan_out(spark, fan_out):
    records = np.zeros(500, [("id", "<i8"), ("flag", "?"), ("bytes", "u1", 3)])
    records["id"], records["bytes"][:, 1] = np.arange(500), np.arange(500) % 20
    exchange = Exchange(records.dtype, 20, fan_out=fan_out)
    packed = [
        exchange.pack(part, part["id"] << 32) for part in np.split(records, [0, 7, 300])
    ]

    def summarise_bucket(bucket):
        return pa.table(
            {
                "ids": [sorted(bucket["id"].tolist())],
                "sum": [int(bucket["bytes"].sum())],
            }
        )

    blocks = spark.createDataFrame(pa.Table.from_batches(packed))
    result = exchange.apply(
        blocks, summarise_bucket, "ids array<bigint>, sum bigint"
    ).collect()
    assert sorted(map(tuple, result)) == [
        (list(range(n, 500, 20)), 25 * n) for n in range(20)
    ]
