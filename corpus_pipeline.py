"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output and the directory containing the
other tables. Stage outputs are materialized as Parquet in the cluster's shared storage, so losing
an executor only triggers recomputation within the current stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.mixing import mix_documents
from spokehouse.llm.near_duplicates import drop_near_duplicates
from spokehouse.llm.quality import drop_rejected
from spokehouse.llm.queries import TRAINING_MIXTURE, labelled_domains, read_table
from spokehouse.llm.sharding import shuffle_into_shards, write_shards
from spokehouse.llm.shingles import Similarity
from spokehouse.session import build_session, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, fail a quality rule or come from a rejected source."""
    return drop_rejected(docs, host="source")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate by ID."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item (more for short items)."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mixture, or keep all if there are no labels."""
    classifier = labelled_domains(docs, read_table(spark, sf_dir, "labels"))
    return mix_documents(docs, classifier, TRAINING_MIXTURE)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including upsampled copies, a ``slot`` in one of eight equal-size shards."""
    return shuffle_into_shards(docs, shards=8)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, benchmark and labels"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
