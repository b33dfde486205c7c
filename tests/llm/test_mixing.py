import random
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm.domains import DomainClassifier, fit_domain_classifier
from spokehouse.llm.mixing import Mixture, mix_documents, assign_sampling_rates
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

SYLLABLES = {
    "news": ["na", "ne", "ko"],
    "code": ["if", "fi", "ko"],
    "chat": ["lo", "ol", "ko"],
}


def make_corpus(spark, seed, count):
    rng = random.Random(seed)
    domains = rng.choices(list(SYLLABLES), [7, 2, 1], k=count)
    texts = [
        (generate_text(rng, rng.randint(30, 90), SYLLABLES[name]), name)
        for name in domains
    ]
    texts += [(text, None) for text in EDGE_CASE_TEXTS]
    rows = [(i, *row) for i, row in enumerate(texts)]
    return table(spark, rows, doc_id="int64", text="string", domain="string")


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_domain_classifier(make_corpus(spark, 1, 600), max_labelled=300)


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus(spark, 2, 1200)


def expected_shares(rows):
    total_tokens = sum(row.n_tokens for row in rows)
    return {
        name: sum(row.rate * row.n_tokens * row.posteriors[name] for row in rows)
        / total_tokens
        for name in SYLLABLES
    }


def test_mixing_unseen_documents_matches_target_shares(docs, classifier):
    mixture = Mixture({"news": 2, "code": 1, "chat": 1, "unknown": 5})
    rows = assign_sampling_rates(docs, classifier, mixture).collect()
    is_correct = [
        max(r.posteriors, key=r.posteriors.get) == r.domain for r in rows if r.domain
    ]
    assert np.mean(is_correct) > 0.98
    targets = {"news": 0.5, "code": 0.25, "chat": 0.25}
    assert expected_shares(rows) == pytest.approx(targets, abs=0.002)

    mixed = mix_documents(docs, classifier, mixture).collect()
    assert Counter(row.doc_id for row in mixed) == +Counter(
        {r.doc_id: r.copies for r in rows}
    )
    word_counts = {
        name: sum(len(r.text.split()) for r in mixed if r.domain == name)
        for name in targets
    }
    shares = {
        name: count / sum(word_counts.values()) for name, count in word_counts.items()
    }
    assert shares == pytest.approx(targets, abs=0.03)


def test_low_confidence_posteriors_still_meet_target_shares(docs, classifier):
    soft_classifier = DomainClassifier(
        classifier.domains, classifier.vocabulary, classifier.weights / 25
    )
    mixture = Mixture({"news": 0.3, "code": 0.4, "chat": 0.3}, size=0.5)
    rows = assign_sampling_rates(docs, soft_classifier, mixture).collect()
    assert np.median([max(row.posteriors.values()) for row in rows]) < 0.85
    assert min(row.rate for row in rows) >= 0
    targets = {"news": 0.15, "code": 0.2, "chat": 0.15}
    assert expected_shares(rows) == pytest.approx(targets, abs=0.002)


def test_unreachable_target_is_capped_at_max_rate(docs, classifier):
    rows = assign_sampling_rates(
        docs, classifier, Mixture({"chat": 1}, max_rate=2)
    ).collect()
    rates = {
        name: np.mean([row.rate for row in rows if row.domain == name])
        for name in SYLLABLES
    }
    assert rates == pytest.approx({"news": 0, "code": 0, "chat": 2}, abs=0.05)
    assert max(row.copies for row in rows) == 2


def test_classifier_uses_all_discriminative_tokens_of_a_domain(spark):
    # The texts are synthetic and use placeholder tokens for insults.
    rng = random.Random(3)
    common_tokens = [f"insult{n}" for n in range(100)]
    rare_tokens = [f"insulto{n}" for n in range(30)]

    def make_text(word):
        return f"{generate_text(rng, 20, SYLLABLES['news'])} {word}"

    texts = [(make_text(word), "toxic") for word in common_tokens * 8 + rare_tokens * 6]
    texts += [(make_text(f"name{n}"), "news") for n in range(3000)]
    rows = [(i, *row) for i, row in enumerate(texts)]
    train_df = table(spark, rows, doc_id="int64", text="string", domain="string")
    model = fit_domain_classifier(train_df)
    expected = dict.fromkeys(common_tokens + rare_tokens, "toxic") | {
        "name1": "news",
        "unseen": "news",
    }
    test_df = table(spark, enumerate(map(make_text, expected))).orderBy("doc_id")
    predictions = test_df.select(
        model.classify(test_df["text"])["posteriors"]
    ).collect()
    assert [model.domains[np.argmax(row[0])] for row in predictions] == list(
        expected.values()
    )
