import functools
import itertools
import random

from spokehouse.llm import licenses
from spokehouse.llm.license_texts import CUE_PATTERN, TEMPLATES
from spokehouse.llm.licenses import align, scan_licenses
from spokehouse.llm.queries import license_statements
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, generate_text, table


def scan_license_texts(spark, texts):
    rows_by_id = index_by_id(scan_licenses(table(spark, enumerate(texts))))
    return [rows_by_id[i] for i in range(len(texts))]


@functools.cache
def edit_distance(a, b):
    if not (a and b):
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_detects_every_template_at_any_offset(spark):
    rng = random.Random(1)
    cases = TEMPLATES * 12
    texts = [
        f"{generate_text(rng, rng.randrange(400))}\n{template}\n{generate_text(rng, rng.randrange(3) * 100)}"
        for _, template in cases
    ]
    for (name, template), row in zip(cases, scan_license_texts(spark, texts)):
        assert [(f.license, f.missing, f.added) for f in row.license_findings] == [
            (name, [], [])
        ]
        finding = row.license_findings[0]
        assert row.text[finding.start : finding.end] == template.rstrip(".")


def test_confirmation_depends_on_missing_and_added_words(spark):
    mit_grant = next(
        template for name, template in TEMPLATES if name == "MIT" and len(template) > 99
    )
    cases = {
        "# " + mit_grant.upper().replace("\n", "\n# "): ("MIT", True, [], []),
        mit_grant.replace("furnished", "given"): (
            "MIT",
            True,
            ["furnished"],
            ["given"],
        ),
        mit_grant.replace("and/or sell", "and/or not sell"): (
            "MIT",
            False,
            [],
            ["not"],
        ),
        "Released under MIT license": ("MIT", True, ["the"], []),
        "It is not released under the MIT License.": ("MIT", False, [], ["not"]),
        "Offered under the Apache License, Version 1.0": (
            "Apache-2.0",
            False,
            ["2"],
            ["1"],
        ),
    }
    for expected, row in zip(cases.values(), scan_license_texts(spark, list(cases))):
        [finding] = row.license_findings
        assert (
            finding.license,
            finding.confirmed,
            finding.missing,
            finding.added,
        ) == expected
        assert row.licenses == [expected[0]] * expected[1]


def test_detects_all_statements_and_ignores_incidental_mentions(spark):
    dual_license = "Code under the ISC License, pictures under CC BY-SA 4.0. "
    mentions = [
        "My driving licence is under the mat.",
        "Copyright law gives rights to all.",
    ]
    rows = scan_license_texts(spark, [dual_license * 40, *mentions, *EDGE_CASE_TEXTS])
    assert (rows[0].licenses, len(rows[0].license_findings)) == (
        ["CC-BY-SA-4.0", "ISC"],
        80,
    )
    assert not any(row.license_findings for row in rows[1:])


def test_report_includes_evidence_for_every_statement(spark, tmp_path):
    text = (
        "Code under the ISC License. The manual is not released under the MIT License."
    )
    texts = [text, "Nothing is stated here.", None]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = (
        license_statements(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    )
    assert [
        (r.doc_id, r.license, r.n_findings, r.confirmed, r.added_words) for r in report
    ] == [
        (0, "ISC", 2, True, ""),
        (0, "ISC", 2, False, "not"),
        (1, None, 0, None, None),
        (2, None, 0, None, None),
    ]
    findings = [
        (f.license, f.start, f.end)
        for f in scan_license_texts(spark, [text])[0].license_findings
    ]
    assert [(r.stated_license, r.start, r.end) for r in report[:2]] == findings


def test_repeated_license_text_reuses_cached_alignment_at_any_offset(monkeypatch):
    rng, align_calls = random.Random(3), []
    monkeypatch.setattr(
        licenses, "align", lambda *args: align_calls.append(args) or align(*args)
    )
    template = dict(TEMPLATES)["BSD-3-Clause"]
    padded_license = f"{generate_text(rng, 200)} {template} {generate_text(rng, 200)}"
    scanner = licenses._Scanner(TEMPLATES, CUE_PATTERN)
    scanner.scan(padded_license)
    assert align_calls
    align_calls.clear()
    for text in (
        f"{generate_text(rng, n_words)} {padded_license}" for n_words in (1, 50, 999)
    ):
        [(name, start, end, confirmed, *_)] = scanner.scan(text)
        assert (name, text[start : end + 1], confirmed) == (
            "BSD-3-Clause",
            template,
            True,
        )
    assert not align_calls


def test_alignment_finds_substring_with_minimum_edit_distance():
    rng = random.Random(2)
    for _ in range(150):
        template, block = (
            "".join(rng.choices("abc", k=rng.randint(1, n))) for n in (5, 9)
        )
        alignment = align(list(template), list(block))
        spans = itertools.combinations_with_replacement(range(len(block) + 1), 2)
        assert alignment.edits == min(
            edit_distance(template, block[a:b]) for a, b in spans
        )
        assert alignment.edits == edit_distance(
            template, block[alignment.start : alignment.end]
        )
