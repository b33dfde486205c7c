"""Report queries that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import text_or_empty
from spokehouse.llm.decontamination import flag_contaminated
from spokehouse.llm.domains import DomainClassifier, fit_domain_classifier
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.lines import drop_common_lines
from spokehouse.llm.mixing import Mixture, assign_sampling_rates
from spokehouse.llm.near_duplicates import find_near_duplicates
from spokehouse.llm.quality import judge_documents
from spokehouse.llm.sharding import shuffle_into_shards
from spokehouse.llm.shingles import Similarity
from spokehouse.llm.substrings import remove_repeated_passages

# Half English; the rest is upsampled relative to the crawl. Toxic and low-quality text get weight 0.
TRAINING_MIXTURE = Mixture({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a domain classifier on labelled text: ``toxic``, ``low_quality``, or else its language."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "low_quality"
    )
    domain = domain.when((F.col("toxic") == 0) & (F.col("quality") == 1), F.col("lang"))
    labels = labels.select("doc_id", "quality", "toxic")
    labelled_df = docs.select("doc_id", "text", "lang").join(labels, "doc_id")
    return fit_domain_classifier(labelled_df.withColumn("domain", domain))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, failed rules and filter result, using its source as host."""
    return judge_documents(read_table(spark, data_dir, "documents"))


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's checksum and position in eight shuffled shards of equal row count."""
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=8)
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in ten or more documents, and hash the rest."""
    cleaned_df = drop_common_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from an earlier document, and hash the rest."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag and its highest-coverage benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(docs, benchmark)
    n_tiles = F.coalesce(F.array_size("tiles"), F.lit(0)).alias("n_tiles")
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", n_tiles
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=2, threshold=0.8))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of evidence per license statement, or a single row for a document with none.

    ``license`` lists the document's confirmed licenses; ``stated_license`` is the statement's own.
    """
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    statements_df = scanned_df.select(
        "doc_id",
        F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
        F.size("license_findings").alias("n_findings"),
        "license_findings",
    ).withColumn("finding", F.explode_outer("license_findings"))
    finding = F.col("finding")
    return statements_df.select(
        *("doc_id", "license", "n_findings"),
        *(
            finding[name].alias(name)
            for name in ("start", "end", "confirmed", "saved_bytes")
        ),
        *(
            F.array_join(finding[name], " ").alias(f"{name}_words")
            for name in ("missing", "added")
        ),
        finding["license"].alias("stated_license"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most likely domain and its sampling rate in the training mixture."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rates_df = assign_sampling_rates(
        docs, labelled_domains(docs, labels), TRAINING_MIXTURE
    )
    domain_posteriors = F.arrays_zip(
        F.map_values("posteriors"), F.map_keys("posteriors")
    )
    top_domain = F.array_max(
        domain_posteriors.cast("array<struct<posterior: double, domain: string>>")
    )
    return rates_df.select(
        "doc_id",
        *(top_domain[name].alias(name) for name in ("domain", "posterior")),
        *("n_tokens", "rate", "copies"),
    )
