"""Tests for license notice detection on synthetic documents."""

import pytest

from riskloom.llm.license_templates import Template, default_templates
from riskloom.llm.licenses import scan_licenses
from tests.llm.made_up_corpus import collect_sorted_by_id, documents
from tests.support import physical_plan

MIT = next(template.text for template in default_templates() if template.label == "mit")

EXPECTED_LICENSES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "See the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "MIT license; ALL RIGHTS RESERVED. GNU General Public License version 3": (
        "gpl,gpl-3.0,mit,reserved"
    ),
    MIT.replace(" ", "\n * ")
    .replace("any", "any natural")
    .replace("merge", "join"): "mit",
    MIT.replace("is hereby granted", "is not granted"): "",
    " ".join(sorted(MIT.split())): "",
    "Mit der License hat Apache in Version 0 oder 2 nichts zu tun.": "",
    "MIT " * 12 + "License": "mit",
    "": "",
}


def test_license_match_requires_word_order_and_key_phrases(spark):
    scanned_df = scan_licenses(documents(spark, EXPECTED_LICENSES))
    rows = collect_sorted_by_id(scanned_df)
    assert {row.text: row.labels for row in rows} == EXPECTED_LICENSES
    assert rows[0].score == 1 and 0.7 < rows[5].score < 1 and rows[6].score == 0
    assert "Python" not in physical_plan(scanned_df)


def test_detects_every_template_at_correct_word_offset(spark):
    templates = default_templates()
    texts = [f"one two three {template.text} four" for template in templates]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [*texts, "mit by " * 50_000 + MIT]))
    )
    for template, row in zip(templates, rows):
        assert (template.label, 3, 1.0) in row.notices
    assert rows[-1].notices == [("mit", 100_000, 1.0)]


def test_downweights_words_with_high_document_frequency(spark):
    templates = [
        Template("own", "the quokka charter grants the use", ("quokka charter",))
    ]
    texts = [
        "quokka charter grants",
        "the quokka charter of the use",
        *["the use"] * 50,
    ]
    rare_match, common_match, *_ = collect_sorted_by_id(
        scan_licenses(documents(spark, texts), templates, min_score=0.1)
    )
    assert 1 > rare_match.score > common_match.score > 0
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, texts), [Template("own", "quokka", ())])
