"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, all of its documents are rejected. Each host's failure
rate is first shrunk towards the global rate with an empirical beta prior, so a few bad pages do not
get a small host rejected. Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import (
    WORD_PATTERN,
    let,
    count_covered_positions,
    text_or_empty,
)
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    mean_word_length: tuple[int, int] = (3, 12)
    max_duplicate_line_percent: int = 50
    max_stutter_percent: int = 30
    max_host_failure_rate: float = 0.5


def judge_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return one row of quality metrics and filter results per document.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words`` (words in 8-grams that occur more than once) and
    ``n_stutter_words`` (words equal to the previous word). ``failed_rules`` lists the violated
    rules, and ``base_failed`` flags text that is too short or too repetitive. A document is
    ``kept`` if it passes every rule and its host is not rejected.

    Null or empty text is too short. A document with a null host is evaluated on its text alone.
    Duplicate rows each count towards their host's failure rate.
    """
    return _judge(docs, rules, host).drop("row_hash")


def drop_rejected(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Filter ``docs`` to the rows that ``judge_documents`` keeps, preserving all columns."""
    rejected_df = (
        _judge(docs, rules, host).where(~F.col("kept")).select("doc_id", "row_hash")
    )
    # Rejections grow with the corpus, so never broadcast them. A hash join avoids sorting the text.
    rejected_df = materialize(rejected_df, "rejected").hint("shuffle_hash")
    hash_matches = F.xxhash64(docs["text"], docs[host]) == rejected_df["row_hash"]
    return docs.join(
        rejected_df,
        docs["doc_id"].eqNullSafe(rejected_df["doc_id"]) & hash_matches,
        "anti",
    )


def host_verdicts(outcomes_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's smoothed failure rate and rejection flag from ``(host, failed)`` rows."""
    counts_df = outcomes_df.where(F.col("host").isNotNull()).groupBy("host")
    counts_df = counts_df.agg(
        F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    )
    alpha, beta = fit_beta_prior(counts_df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    is_rejected = smoothed_rate > max_failure_rate
    return counts_df.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def fit_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta-binomial model to ``(documents, failures)`` by the method of moments.

    Greater overdispersion across hosts gives a weaker prior.
    """
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_squared_sizes, weighted_squared_rates = (
        counts_df.agg(
            F.count("*"),
            F.sum(documents),
            F.sum(failures),
            F.sum(documents * documents),
            F.sum((failures * failures / documents).cast("decimal(28,9)")).cast(
                "double"
            ),
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH
    mean = n_failures / n_docs if n_hosts else 0.0
    strength = min_strength
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        overdispersion = (weighted_squared_rates - n_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        correlation = overdispersion / (
            n_docs - sum_squared_sizes / n_docs - (n_hosts - 1)
        )
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def _judge(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    metrics_df = docs.select(
        "doc_id",
        F.inline(
            F.transform(
                F.array(words),
                lambda doc_words: _quality_metrics(text_or_empty(), doc_words),
            )
        ),
        F.col(host).cast("string").alias("host"),
        F.xxhash64("text", host).alias("row_hash"),
    )
    violations = _rule_violations(rules)
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    evaluated_df = materialize(metrics_df, "measures").withColumn(
        "failed_rules", failed_rules
    )

    has_failures = F.size("failed_rules") > 0
    outcomes_df = evaluated_df.select("host", has_failures.alias("failed"))
    hosts_df = host_verdicts(outcomes_df, rules.max_host_failure_rate)
    null_host_df = evaluated_df.where(F.col("host").isNull()).withColumn(
        "host_rejected", F.lit(False)
    )
    joined_df = salted_join(evaluated_df, hosts_df, ["host"], ["doc_id", "row_hash"])
    return joined_df.unionByName(null_host_df, allowMissingColumns=True).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (violations["too_short"] | violations["repetitive"]).alias("base_failed"),
        (~has_failures & ~F.col("host_rejected")).alias("kept"),
        *(
            "n_stutter_words",
            "failed_rules",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
        "row_hash",
    )


def _rule_violations(rules: QualityRules) -> dict[str, Column]:
    def exceeds_percent(
        percent: int, count_col: str, total_col: str = "n_words"
    ) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    min_chars, max_chars = (
        length * F.col("n_words") for length in rules.mean_word_length
    )
    return {
        "too_short": F.col("n_words") < rules.min_words,
        "repetitive": exceeds_percent(rules.max_repeat_percent, "n_repeat_words"),
        "symbols": exceeds_percent(rules.max_symbols_per_100_words, "n_symbols"),
        "word_length": ~F.col("word_chars").between(min_chars, max_chars),
        "duplicate_lines": exceeds_percent(
            rules.max_duplicate_line_percent, "n_dup_lines", "n_lines"
        ),
        "stutter": exceeds_percent(rules.max_stutter_percent, "n_stutter_words"),
    }


def _quality_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines,
            lambda doc_lines: F.size(doc_lines) - F.size(F.array_distinct(doc_lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutter_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return F.struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_entries, i - 1)["window"]
            next_ngram = F.get(sorted_entries, i + 1)["window"]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = count_covered_positions(
            let(F.sort_array(entries), find_duplicate_starts), REPEAT_WINDOW
        )
        # Most texts have no duplicate n-grams, and a hash set checks that faster than sorting.
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_covered_words)
    ).otherwise(0)
