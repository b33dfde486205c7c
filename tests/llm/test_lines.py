import random
from collections import defaultdict

from spokehouse.llm.lines import drop_common_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, table


def brute_force_line_dedup(rows, min_documents):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    doc_ids_by_line[""].clear()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalise(line)]) < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(spark, rows, **options):
    result = drop_common_lines(table(spark, rows), **options)
    return sorted(
        map(tuple, result["doc_id", "text", "n_lines", "n_dropped"].collect()), key=repr
    )


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    lines = [
        f"{indent}{word} {i}"
        for i in range(40)
        for indent in ("", "\t")
        for word in "aAéÉ"
    ]
    lines += ["", " \r", " "] * 9
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(170)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "\n".join(lines * 200)]))
    rows += [rows[0], (1, texts[2]), (None, texts[3]), (None, texts[4])]
    assert run_line_dedup(spark, rows) == sorted(
        brute_force_line_dedup(rows, 10), key=repr
    )


def test_threshold_counts_distinct_documents(spark):
    rows = [(1, "menu\nown\nown\nown"), (2, " MENU\r\nown"), (2, "own"), (3, "menu")]
    assert run_line_dedup(spark, rows, min_documents=3) == [
        (1, "own\nown\nown", 4, 1),
        (2, "own", 1, 0),
        (2, "own", 2, 1),
        (3, "", 1, 1),
    ]
