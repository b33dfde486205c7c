import itertools
import random
import re

import numpy as np
import pytest

from spokehouse.llm import decontamination
from spokehouse.llm.arrays import mix64
from spokehouse.llm.decontamination import (
    ContaminationThreshold,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from spokehouse.llm.tiling import greedy_tiles
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, generate_text, table


def items(spark, texts):
    return table(spark, enumerate(texts), item_id="int64", text="string")


def brute_force_tiles(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest = (0, 0, 0)
        for i, j in itertools.product(range(len(pattern)), range(len(text))):
            common_prefix = itertools.takewhile(
                lambda pair: pair[0] == pair[1], zip(pattern[i:], text[j:])
            )
            longest = max(
                longest, (i, j, len(list(common_prefix))), key=lambda tile: tile[2]
            )
        i, j, length = longest
        if length < min_length:
            return tiles
        tiles.append(longest)
        pattern[i : i + length], text[j : j + length] = ["tiled"] * length, [
            "used"
        ] * length


def test_tiling_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        sizes = (rng.randrange(limit) for limit in (20, 20, 30))
        *patterns, text = (rng.choices([1, 2, 3], [6, 3, 1], k=size) for size in sizes)
        min_length = rng.randint(1, 4)
        *hashed_patterns, hashed_text = (
            mix64(np.array(words)) for words in (*patterns, text)
        )
        tilings = greedy_tiles(hashed_patterns, hashed_text, min_length)
        assert tilings == [
            brute_force_tiles(pattern, text, min_length) for pattern in patterns
        ]


@pytest.mark.parametrize("min_words", [1, 8])
def test_seed_join_has_no_false_negatives(spark, min_words):
    rng = random.Random(2)
    item_tokens, doc_tokens = (
        [rng.choices("abc", k=rng.randint(4, 18)) for _ in range(n)] for n in (12, 90)
    )
    expected = {}
    for (i, item), (j, text) in itertools.product(
        enumerate(item_tokens), enumerate(doc_tokens)
    ):
        covered = sum(tile[2] for tile in brute_force_tiles(item, text, 4))
        if 2 * covered >= len(item) and covered >= min(min_words, len(item)):
            expected[j, i] = covered / len(item)
    docs = table(spark, enumerate(map(" ".join, doc_tokens)))
    benchmark = items(spark, map(" ".join, item_tokens))
    overlaps = find_overlaps(
        docs, benchmark, ContaminationThreshold(min_words=min_words)
    ).collect()
    assert len(expected) > 20
    assert {(row.doc_id, row.item_id): row.coverage for row in overlaps} == expected


def test_detects_reordered_and_reformatted_passages(spark):
    rng = random.Random(3)
    item = generate_text(rng, 40).split()
    chunks = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    cases = {
        f"{generate_text(rng, 50_000)} {' '.join(item)}": 1.0,
        f" {generate_text(rng, 3)} ".join(reversed(chunks)): 1.0,
        "—\n".join(item).upper(): 1.0,
        " ".join(item[:20]): 0.5,
        " ".join(item[:19] * 5): None,
        " ".join(reversed(item)): None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    docs = table(spark, enumerate(cases))
    benchmark = items(spark, [" ".join(item), None, "one"])
    flagged = index_by_id(flag_contaminated(docs, benchmark))
    for i, coverage in enumerate(cases.values()):
        assert (flagged[i].coverage, flagged[i].contaminated) == (
            coverage,
            coverage is not None,
        )
    assert sorted(index_by_id(drop_contaminated(docs, benchmark))) == list(
        range(4, len(cases))
    )


def test_shared_phrase_counts_towards_coverage_of_each_item(spark):
    rng = random.Random(4)
    phrase = generate_text(rng, 8)
    suffixes = [generate_text(rng, 16).split() for _ in range(20)]
    item_texts = [f"{phrase} {' '.join(suffix)}" for suffix in suffixes] + [
        f"{phrase} and no more"
    ]
    doc_texts = [
        phrase,
        f"{' '.join(suffixes[3][5:9])} {phrase}",
        f"{phrase} {suffixes[4][0]}",
    ]
    overlaps = find_overlaps(
        table(spark, enumerate(doc_texts)), items(spark, item_texts)
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in overlaps) == [
        (0, 20),
        (1, 3),
        (1, 20),
        (2, 20),
    ]


def test_boilerplate_phrase_alone_does_not_match_short_item(spark):
    questions = ["Which of the following is a prime number?", "Name the longest river"]
    cases = {
        "Tell us which of the following is your address.": None,
        "Is a prime number, you ask? Which of the following?": 0,
        "Quiz: name the longest river.": 1,
        "Name the longest street.": None,
    }
    flagged = index_by_id(
        flag_contaminated(table(spark, enumerate(cases)), items(spark, questions))
    )
    assert [flagged[i].item_id for i in range(len(cases))] == list(cases.values())


def test_unselected_text_column_is_not_shuffled(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table(session, [(1, "a b c d e")]).write.parquet(str(tmp_path / "docs"))
    docs = session.read.parquet(str(tmp_path / "docs"))
    flagged = flag_contaminated(docs, items(session, ["a b c d"]))
    flagged.select("doc_id", "n_items").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(r"\b(text|row)#", "".join(shuffle_inputs))


def test_duplicate_rows_are_tiled_once(spark, monkeypatch):
    materialized = {}
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df, label: materialized.setdefault(
            label, original_materialize(df, label)
        ),
    )
    docs = table(spark, [(1, "a b c d e")] * 500)
    flagged = flag_contaminated(docs, items(spark, ["a b c d"])).collect()
    assert [row.n_items for row in flagged] == [1] * 500
    assert materialized["tiles"].count() == 1
