import random
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm.quality import drop_rejected, fit_beta_prior, judge_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
    table,
    words_of,
)


def make_documents_with_source(spark, rows):
    return table(spark, rows, doc_id="int64", text="string", source="string")


def expected_base_metrics(text):
    words = words_of(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "\r\n", "#é "]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "x " * 30_000,
        generate_text(rng, 20_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    results = index_by_id(
        judge_documents(
            make_documents_with_source(spark, [(*row, "s") for row in enumerate(texts)])
        )
    )
    assert {i: tuple(row[1:7]) for i, row in results.items()} == {
        i: expected_base_metrics(text) for i, text in enumerate(texts)
    }


def test_each_rule_at_its_threshold(spark):
    def make_words(count, stem="word"):
        return " ".join(f"{stem}{i}" for i in range(count))

    repeated_passage = f"{make_words(12, 'echo')} {make_words(12, 'echo')}"
    cases = {
        make_words(20): [],
        make_words(19): ["too_short"],
        f"{repeated_passage} {make_words(56)}": [],
        f"{repeated_passage} {make_words(55)}": ["repetitive"],
        make_words(20) + "##": [],
        make_words(20) + "###": ["symbols"],
        make_words(20, "twelveletters"): ["word_length"],
        make_words(20) + "\nmenu" * 3: [],
        make_words(20) + "\nmenu" * 4: ["duplicate_lines"],
        "the " * 7 + make_words(13): [],
        "the " * 8 + make_words(12): ["stutter"],
    }
    results = index_by_id(
        judge_documents(
            make_documents_with_source(
                spark, [(*row, None) for row in enumerate(cases)]
            )
        )
    )
    for i, failed_rules in enumerate(cases.values()):
        assert (results[i].failed_rules, results[i].kept) == (
            failed_rules,
            not failed_rules,
        )


def test_drops_low_quality_host_only_with_enough_documents(spark):
    rng = random.Random(2)
    hosts = {f"fine{i}": (36, 4) for i in range(40)} | {
        "farm": (15, 45),
        "unlucky": (1, 2),
    }
    hosts[None] = (1, 30)
    rows = [
        (generate_text(rng, num_words), host)
        for host, (num_passing, num_failing) in hosts.items()
        for num_words in [25] * num_passing + [3] * num_failing
    ]
    filtered_df = drop_rejected(
        make_documents_with_source(spark, [(i, *row) for i, row in enumerate(rows)])
    )
    assert filtered_df.columns == ["doc_id", "text", "source"]
    expected = {
        host: num_passing for host, (num_passing, _) in hosts.items() if host != "farm"
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts = table(spark, zip(sizes, failures), documents="int64", failures="int64")
    assert fit_beta_prior(counts) == pytest.approx((2, 8), rel=0.1)
