import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text, table

SYLLABLES = {
    "en": ["th", "ing", "ea", "ly"],
    "de": ["sch", "ung", "ä", "ei"],
    "fr": ["eau", "é", "oi", "qu"],
    "es": ["ñ", "os", "ci", "ra"],
}


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1, 1], k=400)
    rows = [
        (i, generate_text(rng, 120, SYLLABLES[lang]), lang, "web")
        for i, lang in enumerate(languages)
    ]
    # The mixture upsamples Spanish, so only a filter can remove these documents.
    original = rows[languages.index("es")]
    benchmark_text = generate_text(rng, 30, SYLLABLES["es"])
    bad_texts = [
        "ñosci ra",
        apply_random_edits(rng, original[1], 1),
        f"{generate_text(rng, 90, SYLLABLES['es'])} {benchmark_text}",
    ]
    rows += [(400 + i, text, "es", "web") for i, text in enumerate(bad_texts)]
    labels = [(i, 1, 0) for i in range(0, 400, 2)]
    docs = table(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )
    tables = {
        "documents": docs,
        "benchmark": table(
            spark, [(0, benchmark_text)], item_id="int64", text="string"
        ),
        "labels": table(spark, labels, doc_id="int64", quality="int32", toxic="int32"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    output_ids = {row.doc_id for row in result}
    assert max(output_ids) < 400
    assert {i for i, lang in enumerate(languages) if lang in ("es", "fr")} <= output_ids
    shares = {
        lang: n / len(result) for lang, n in Counter(row.lang for row in result).items()
    }
    assert shares == pytest.approx(corpus_pipeline.TRAINING_MIXTURE.weights, abs=0.04)
    assignments = sorted((row.slot, row.shard) for row in result)
    assert assignments == [divmod(i, 8) for i in range(len(result))]
