"""Test license detection against a pure-Python reference scan. All notices are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    make_df,
    get_physical_plan,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from tillflow.llm.license_signatures import SIGNATURES, Signature
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.queries import BASE_PHRASES, license_report


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate a random match for `pattern`. Supports only the regex syntax the signatures use."""

    def expand_quantifier(choices: list[str], quantifier: str | None) -> str:
        low, high = {None: (1, 1), "?": (0, 1)}.get(quantifier) or map(
            int, quantifier[1:-1].split(",")
        )
        return "".join(rng.choices(choices, k=rng.randint(low, high)))

    text = pattern.replace(r"\w+", "any").replace(r"\d", "[0123]")
    text = re.sub(r"\[(.*?)]", lambda m: rng.choice(m[1].replace("-", "")), text)
    text = re.sub(r"([^)])\?", lambda m: expand_quantifier([m[1]], "?"), text)
    while "(" in text:
        text = re.sub(
            r"\(([^()]*)\)(\?|{.*?})?",
            lambda m: expand_quantifier(m[1].split("|"), m[2]),
            text,
        )
    return text


def reference_scan(text: str) -> list[tuple]:
    """Match every signature without the keyword prefilter, and compare all pairs of detections."""
    normalized = "".join(f" {word}" for word in reference_tokenize(text))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            index,
        )
        for index, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f" (?:{signature.pattern})(?![^ ])", normalized, re.ASCII
        )
    ]

    def priority_key(detection: tuple) -> tuple:
        return (
            SIGNATURES[detection[2]].priority,
            detection[1] - detection[0],
            -detection[2],
        )

    def is_suppressed(detection: tuple) -> bool:
        overlapping = (
            other
            for other in detections
            if other[0] <= detection[1] and detection[0] <= other[1]
        )
        return any(
            priority_key(other) > priority_key(detection) for other in overlapping
        )

    return sorted((*detection, is_suppressed(detection)) for detection in detections)


def test_every_signature_match_contains_its_keywords():
    rng = random.Random(0)
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES:
        for example in {
            generate_matching_text(signature.pattern, rng) for _ in range(60)
        }:
            assert (
                re.fullmatch(signature.pattern, example)
                and reference_tokenize(example) == example.split()
            )
            keyword_groups = signature.keyword_choices()
            assert all(
                set(keywords) & set(example.split()) for keywords in keyword_groups
            ), example


def test_detections_match_reference_scan(spark):
    rng = random.Random(1)
    examples = [
        generate_matching_text(signature.pattern, rng) for signature in SIGNATURES * 2
    ]
    rng.shuffle(examples)
    texts = [
        ", ".join(examples[start : start + 6]) for start in range(0, len(examples), 6)
    ]
    for row in scan_licenses(make_df(spark, enumerate(texts))).collect():
        actual = [
            (d.first_word, d.last_word, d.signature, d.suppressed)
            for d in row.detections
        ]
        assert actual == reference_scan(row.text)


def test_highest_priority_detection_suppresses_overlaps(spark):
    notices = {
        "the GNU Lesser General Public License, version 2.1": ["lgpl-2"],
        "GNU Affero General Public License v3": ["agpl-3"],
        "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
        "see http://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
        "MIT-licensed or GPLv3. All rights reserved.": [
            "all-rights-reserved",
            "gpl-3",
            "mit",
        ],
        "This file is not licensed under the GPL.": [],
        "Kommt mit, the permit license is no remit licensed": [],
    }
    results = scan_licenses(make_df(spark, enumerate(notices))).collect()
    assert {row.text: row.licenses for row in results} == notices
    assert all((0 < row.confidence <= 1) == bool(row.licenses) for row in results)


def test_report_includes_every_base_phrase_occurrence(spark, corpus_dir):
    expected = []
    for doc_id, text in sorted(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        words = reference_tokenize(text)
        label_by_position = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append((doc_id, len(words), len(label_by_position), *bounds, labels))
    report = collect_sorted_rows(license_report(spark, corpus_dir))
    assert [row[:6] for row in report] == expected
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in report)


@pytest.mark.parametrize("labels", ["ab", "ba"])
def test_breaks_ties_by_signature_order(spark, labels):
    signatures = [Signature(label, "free", "free use") for label in labels]
    result_df = scan_licenses(make_df(spark, [(1, "Free use")]), signatures)
    assert result_df.first().licenses == [labels[0]]


def test_handles_long_text_with_many_notices(spark):
    result_df = scan_licenses(make_df(spark, [(1, "CC BY-NC " * 20_000)]))
    summary_df = result_df.selectExpr(
        "size(filter(detections, d -> NOT d.suppressed))", "licenses"
    )
    assert collect_sorted_rows(summary_df) == [(20_000, ["cc-by-nc"])]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(None, "GPL"), (1, None), (1, "")]), "licenses fields"
    )
    result_df = scan_licenses(docs).select("doc_id", "licenses", "confidence", "fields")
    assert collect_sorted_rows(result_df) == [
        (None, ["gpl"], 0.6, "clash"),
        *[(1, [], 0.0, "clash")] * 2,
    ]
    assert scan_licenses(make_df(spark, [])).isEmpty()


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(license_report(spark, sample_dir("sf0.001")))
    assert "Exchange" not in plan and "EvalPython" not in plan and "Arrow" not in plan
