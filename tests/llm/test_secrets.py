# All credentials in this file are fake test data.
import hashlib
import random
import re
import string
from dataclasses import replace

import numpy as np
import pytest

from spokehouse.llm import char_cnn
from spokehouse.llm.secrets import (
    fit_secret_model,
    recall_threshold,
    scan_secrets,
    summarize_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, generate_text, table


def generate_findings(seed, count):
    """Yield labelled findings: secret tokens, benign identifiers and context-dependent hex."""
    rng = random.Random(seed)
    for _ in range(count):
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        hex_string = "".join(rng.choices("0123456789ABCDEF", k=32))
        identifier = generate_text(rng, 4, ["get", "user", "row", "max"]).replace(
            " ", "_"
        )
        positives = [("", token, True), ("auth=", hex_string, True)]
        negatives = [("", identifier, False), ("md5=", hex_string, False)]
        prefix, candidate, is_secret = rng.choice(positives + negatives)
        yield f"{generate_text(rng, 5)} {prefix}", candidate, f" {generate_text(rng, 5)}", is_secret


def make_findings_df(spark, rows):
    return table(
        spark,
        rows,
        before="string",
        candidate="string",
        after="string",
        is_secret="bool",
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "x", None, False),
        ("a", None, "b", True),
        ("a", "", "b", None),
    ]
    return fit_secret_model(
        make_findings_df(spark, [*generate_findings(1, 1500), *edge_cases]),
        min_recall=0.97,
    )


def base_spans(text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "ToKen",
        "api_key",
        "toKen",
        "ſecret",
        '"',
        " ",
        "=",
        "=",
        ":",
        "😀",
        "abcde",
    ]
    fragments += ["AKIA", "0123456789ab", "01234567"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 23,
        "a" * 24,
        "a" * 100_000,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
    ]
    results = index_by_id(
        summarize_secrets(scan_secrets(table(spark, enumerate(texts)), model))
    )
    for i, expected in enumerate(map(base_spans, texts)):
        counts = [
            sum(span.startswith(kind) for span in expected)
            for kind in ("as", "ac", "hex")
        ]
        assert list(results[i][1:4]) == counts
        assert (
            results[i].base_sha256
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(results[i].spans.split(","))


def test_assignment_span_starts_at_key_and_is_scored_on_value(spark, model):
    # These credentials are fake test data.
    texts = ['😀 Token = "' + "ab" * 12 + '"', "db_password:123456", "password:12345"]
    scanned_df = scan_secrets(
        table(spark, enumerate(texts)), replace(model, threshold=2.0)
    )
    results = index_by_id(summarize_secrets(scanned_df))
    assert [results[i].spans for i in range(3)] == [
        "assign:2:35,hex:11:35",
        "assign:3:18",
        "",
    ]
    [value_probability] = model.probabilities([char_cnn.encode(texts[1], 12, 18)])
    assert index_by_id(scanned_df)[1].secrets[0].probability == pytest.approx(
        value_probability, rel=1e-4
    )


def test_detects_unseen_secrets_with_few_false_positives(spark, model):
    holdout = list(generate_findings(3, 600))
    results = index_by_id(
        scan_secrets(table(spark, enumerate("".join(f[:3]) for f in holdout)), model)
    )
    labels = np.array([finding[3] for finding in holdout])
    detected = np.array(
        [
            [tuple(span[:3]) for span in results[i].secrets]
            == [("learned", len(before), len(before + candidate))]
            for i, (before, candidate, _, _) in enumerate(holdout)
        ]
    )
    assert detected[labels].mean() >= 0.97
    assert detected[~labels].mean() <= 0.02
    encoded = [
        char_cnn.encode(
            before + candidate + after, len(before), len(before + candidate)
        )
        for before, candidate, after, _ in holdout
    ]
    assert np.mean((model.probabilities(encoded) - labels) ** 2) < 0.02


def test_alphabetic_strings_are_scored_only_as_passwords_or_assigned_values(
    spark, model
):
    # These passwords are fake test data.
    texts = [
        "postgres://admin:swordfish@db",
        "pwd=correcthorsebattery",
        "an Internationalization",
    ]
    results = index_by_id(
        scan_secrets(table(spark, enumerate(texts)), replace(model, threshold=0.0))
    )
    candidates = [
        [text[s.start : s.end] for s in results[i].secrets]
        for i, text in enumerate(texts)
    ]
    assert "swordfish" in candidates[0]
    assert candidates[1:] == [["correcthorsebattery"], []]


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="too few findings"):
        fit_secret_model(
            make_findings_df(spark, [row for row in generate_findings(4, 40) if row[3]])
        )


def test_threshold_meets_target_recall_with_95_percent_confidence():
    samples = np.random.default_rng(5).random((1000, 300))
    recalls = np.array([1 - recall_threshold(scores, 0.9) for scores in samples])
    assert 0.94 <= np.mean(recalls >= 0.9) <= 0.99


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    weights = {
        name: w.astype(float) for name, w in char_cnn.initial_weights(rng).items()
    }
    symbols = rng.integers(256, size=(3, 20))
    scores, backward = char_cnn.forward(weights, symbols)
    for name, gradient in backward(np.ones(3)).items():
        delta = rng.normal(0, 1e-8, gradient.shape)
        perturbed_scores, _ = char_cnn.forward(
            {**weights, name: weights[name] + delta}, symbols
        )
        assert (perturbed_scores - scores).sum() == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
