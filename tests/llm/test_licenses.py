"""Tests for license detection. The notices and their authors are fictional."""

import pytest

from gaugelake.llm.licenses import scan_licenses, train_license_scanner
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    collect_by_id,
    documents,
    prose,
    values,
    with_conflicting_columns,
)

# None of these texts matches a template verbatim.
REWORDED_LICENSES = {
    "This project is licensed under the MIT License - see the file for details.": "MIT",
    "The code is made available under the Apache License, Version 2.0": "Apache",
    "Distributed under the GNU General Public License version 2 or later.": "GPL",
    "The library is released under the GNU Lesser General Public License.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Photos are licensed under CC BY-NC 2.0 by their owners": "CC-BY-NC",
    "Content is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": "CC-BY-SA",
    "All maps licensed under CC BY 4.0": "CC-BY",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "A fishing license is sold to the general public under the terms of the act.": "unknown",
    "The band released an album while at MIT.": "unknown",
    "Licensed under the Frobnitz Community License.": "unknown",
}


@pytest.fixture(scope="module")
def scanner():
    notices = ["Released under the MIT License."] * 50
    return train_license_scanner(
        documents([*map(prose, range(100)), *notices, *ODD_TEXTS])
    )


def test_classifies_reworded_notices_without_false_positives(scanner):
    licenses = values(
        scan_licenses(documents(list(REWORDED_LICENSES)), scanner), "license"
    )
    assert dict(zip(REWORDED_LICENSES, licenses, strict=True)) == REWORDED_LICENSES


def test_finding_offsets_match_notice_paragraphs_in_long_text(scanner):
    notices = [
        "All rights reserved.",
        "Released under the MIT License.",
        "All rights reserved.",
    ]
    text = "\n".join(["🌧 é", notices[0], LONG_TEXT, "", *notices[1:]])
    row = collect_by_id(
        scan_licenses(documents([prose(0), text], partitions=1), scanner)
    )[1]
    assert [text[finding.start : finding.end] for finding in row.findings] == notices
    assert (row.license, row.licenses) == ("proprietary", ["proprietary", "MIT"])


def test_merges_wrapped_notice_lines_and_keeps_short_tags_separate(scanner):
    wrapped_notice = (
        " * This library is free software; you can redistribute it and/or\r\n"
        " * modify it under the terms of the GNU Lesser General Public\r\n"
        " * License as published by the Free Software Foundation."
    )
    tags = ["SPDX-License-Identifier: MIT", "SPDX-License-Identifier: Apache-2.0"]
    texts = ["an unfinished line " * 4, "\n".join([wrapped_notice, *tags])]
    rows_by_id = collect_by_id(scan_licenses(documents(texts, partitions=1), scanner))
    assert [
        texts[1][finding.start : finding.end] for finding in rows_by_id[1].findings
    ] == [wrapped_notice, *tags]
    assert (rows_by_id[0].licenses, rows_by_id[1].licenses) == (
        [],
        ["LGPL", "MIT", "Apache"],
    )


def test_prediction_without_similar_template_is_reported_as_unconfirmed(scanner):
    corpus_df = documents(["Photos are licensed under CC BY-NC 2.0 by their owners"])
    row = scan_licenses(corpus_df, scanner, min_similarity=1).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("CC-BY-NC", False)
    ]
    assert row.license == "unknown"


def test_edge_case_texts_have_unknown_license(scanner):
    result_df = scan_licenses(
        with_conflicting_columns(documents(ODD_TEXTS * 2), "license", "findings"),
        scanner,
    )
    assert values(result_df, "license") == ["unknown"] * 2 * len(ODD_TEXTS)


def test_learns_custom_templates_with_empty_corpus():
    scanner = train_license_scanner(
        documents([]), {"house": ["For use by staff members only."]}
    )
    assert scan_licenses(documents([]), scanner).isEmpty()
    result_df = scan_licenses(documents(["for use by STAFF members only"]), scanner)
    assert values(result_df, "license") == ["house"]
