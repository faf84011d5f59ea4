"""Tests for license scanning. The surrounding texts and the altered notices are synthetic."""

import textwrap

import pytest

from ripplecast.llm.license_templates import PROPRIETARY, TEMPLATES
from ripplecast.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    texts,
    with_conflicting_columns,
)

MIT_GRANT = max((template for name, template in TEMPLATES if name == "MIT"), key=len)


def scan(spark, *values, **options):
    return scan_licenses(texts(spark, enumerate(values)), **options).collect()


def test_each_template_matches_only_its_license_inside_wrapped_comment(spark):
    comments = [
        textwrap.indent(textwrap.fill(template, 40), " * ") for _, template in TEMPLATES
    ]
    corpus = [
        f"{random_text(300, i)}\n{text}\n{random_text(300, -i)}"
        for i, text in enumerate(comments)
    ]
    for (name, _), row in zip(TEMPLATES, scan(spark, *corpus), strict=True):
        assert [(finding.license, finding.verdict) for finding in row.findings] == [
            (name, "exact")
        ]
        assert row.licenses == [name] and row.findings[0].bytes_saved > 0


def test_classifies_wording_changes_as_variant_or_altered(spark):
    variant, altered, mention = scan(
        spark,
        MIT_GRANT.replace("associated documentation", "related"),
        MIT_GRANT.replace("and/or sell", "but not sell"),
        "She needs a driving license and permission from the MIT library.",
    )
    (finding,) = variant.findings
    assert (variant.licenses, finding.verdict) == (["MIT"], "variant")
    assert finding.missing_words == ["associated", "documentation"]
    assert finding.added_words == ["related"]
    assert (altered.licenses, altered.findings[0].verdict) == ([], "altered")
    assert mention.findings == []


def test_negated_notice_or_unknown_version_is_not_confirmed(spark):
    negated, unknown = scan(
        spark,
        "This file is not licensed under the MIT License.",
        "Licensed under the GNU General Public License, version 7.",
    )
    assert negated.licenses == unknown.licenses == []
    assert (
        negated.findings[0].added_words == ["not"]
        and unknown.findings[0].verdict == "altered"
    )


def test_reports_offsets_of_all_notices_in_long_text(spark):
    notice = "Released under the MIT License. All rights reserved. "
    text = f"é😀 {notice * 150}{random_text(100_000, 0)}\nLicensed under CC BY-NC 4.0."
    (row,) = scan(spark, text)
    assert row.licenses == ["CC-BY-NC-4.0", PROPRIETARY, "MIT"]
    assert [text[finding.start : finding.end] for finding in row.findings] == [
        *["under the MIT License", "All rights reserved"] * 150,
        "under CC BY-NC 4.0",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(texts(spark, rows), "licenses", "findings")
    ).collect()
    assert [row.licenses for row in scanned] == [[], [], [PROPRIETARY], [PROPRIETARY]]
    assert_conflicting_columns_preserved(scanned)
    assert scan(spark) == []


def test_custom_templates_require_a_cue_and_ties_resolve_to_first(spark):
    custom = [
        ("House", "Shared on the house terms"),
        ("Twin", "Shared on the house terms"),
    ]
    assert scan(spark, custom[0][1], templates=custom, cues="house terms")[
        0
    ].licenses == ["House"]
    with pytest.raises(ValueError, match="House"):
        scan(spark, templates=custom)
