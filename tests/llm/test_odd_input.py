"""Contract tests for all operators and stages: empty tables, edge-case rows and extra columns."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokehouse.llm.char_cnn import initial_weights
from spokehouse.llm.decontamination import flag_contaminated
from spokehouse.llm.domains import fit_domain_classifier
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.lines import drop_common_lines
from spokehouse.llm.mixing import Mixture, assign_sampling_rates
from spokehouse.llm.near_duplicates import find_near_duplicates
from spokehouse.llm.quality import judge_documents
from spokehouse.llm.secrets import SecretModel, scan_secrets
from spokehouse.llm.sharding import shuffle_into_shards
from spokehouse.llm.substrings import remove_repeated_passages
from spokehouse.llm.urls import classify_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

COLLIDING_COLUMN_NAMES = """row key id doc found host kept count copy rank partition segment shard slot lines
    text_hash row_hash position n_lines n_dropped removed version starts n_bytes kept_bytes licenses
    license_findings secrets posteriors rate copies contaminated coverage tiles nth a.b""".split()
UNTRAINED_MODEL = SecretModel(initial_weights(np.random.default_rng(0)), 1.0, 0.0, 0.5)


def judge_texts_as_urls(docs):
    pages = docs.withColumnsRenamed({"doc_id": "page_id", "text": "url"})
    return classify_urls(pages, pages).withColumnRenamed("page_id", "doc_id")


def rate_by_language(docs):
    classifier = fit_domain_classifier(docs.withColumn("domain", F.col("lang")))
    return assign_sampling_rates(docs, classifier, Mixture({"en": 1}))


OPERATORS = {
    "quality": judge_documents,
    "licenses": scan_licenses,
    "urls": judge_texts_as_urls,
    "substrings": remove_repeated_passages,
    "mixing": rate_by_language,
    "sharding": shuffle_into_shards,
    "lines": drop_common_lines,
    "overlaps": lambda docs: flag_contaminated(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "secrets": lambda docs: scan_secrets(docs, UNTRAINED_MODEL),
    "near_duplicates": find_near_duplicates,
}


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(1)
    text = generate_text(rng, 40)
    rows = [
        (i, edge_case_text, None, None)
        for i, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(doc_id, text, "en", "web") for doc_id in (10, 10, 11, None)]
    rows += [(doc_id, generate_text(rng, 40), "en", "web") for doc_id in (11, 12, None)]
    rows += [(13, generate_text(rng, 30_000), "en", None), (None, None, None, None)]
    docs = table(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )
    extra_columns = [F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("meta")
    )


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("side-tables")
    benchmark = table(
        spark, [(1, None), (None, "a b c d e")], item_id="int64", text="string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    labels = [(10, 1, 0), (10, 1, 0), (12, 1, 0), (13, None, None)]
    labels = table(spark, labels, doc_id="int64", quality="int32", toxic="int32")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def ids(docs):
    return Counter(row.doc_id for row in docs.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row(odd, concurrently, name):
    def check(name):
        result = OPERATORS[name](odd)
        empty_result = OPERATORS[name](odd.limit(0))
        assert ids(result) == ids(odd)
        assert len(set(result.columns)) == len(result.columns)
        assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])

    concurrently(check)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_clean_rows_and_columns(
    spark, odd, side_tables, concurrently, name
):
    def check(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        result = stage(spark, odd, side_tables)
        assert result.columns == odd.columns
        overwritten_cols = ("shard", "slot") if name == "sharding" else ()
        input_rows, output_rows = (
            docs.drop(*overwritten_cols).collect() for docs in (odd, result)
        )
        assert all(row in input_rows for row in output_rows)
        assert {12, 13} <= {row.doc_id for row in output_rows}
        assert stage(spark, odd.limit(0), side_tables).collect() == []

    concurrently(check)


@pytest.mark.parametrize("operator", [judge_documents, drop_common_lines])
def test_native_operators_do_not_start_python_workers(
    spark, odd, monkeypatch, operator
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert ids(operator(odd)) == ids(odd)
