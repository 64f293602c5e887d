"""Tests for licence detection. All copyright holders are fictional."""

import textwrap

from fareline.llm import queries
from fareline.llm.licence_catalogue import MIT_TERMS, load_standard_licences
from fareline.llm.licences import find_licences, read_licence_folder, scan_licences
from fareline.workspace import create_local_df
from tests.llm.corpora import index_by_doc_id, make_documents_df
from tests.support import collect_records

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_full_text_match_depends_only_on_normalised_terms(spark):
    wrapped = textwrap.fill(" ".join(MIT_TERMS.split()), 31)
    equivalent_texts = [
        MIT_TERMS,
        f"MIT Licence\r\n\r\nCopyright (c) 2019-2024 A. Example\r\n\r\n{MIT_TERMS.upper()}",
        "/*\n * © 2001 Example Ltd. All rights reserved.\n"
        + textwrap.indent(wrapped, " * "),
        MIT_TERMS.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS"),
        MIT_TERMS.replace('"', "”")
        .replace(" and ", " & ")
        .replace("above ", "above\n"),
    ]
    altered_texts = [
        MIT_TERMS.replace("is hereby", "is not hereby"),
        f"{MIT_TERMS}The Software shall be used for good.",
        MIT_TERMS[:-40],
    ]
    scanned = index_by_doc_id(
        scan_licences(
            make_documents_df(spark, equivalent_texts + altered_texts),
            load_standard_licences(spark),
        )
    )
    for doc_id, row in scanned.items():
        should_match = doc_id < len(equivalent_texts)
        assert (row["licences"], row["is_licence"]) == (
            ["MIT"] * should_match,
            should_match,
        ), doc_id
    assert len({scanned[doc_id]["digest"] for doc_id in (0, 2, 3, 4)}) == 1


def test_detects_line_and_paragraph_notices(spark):
    texts = [
        "A story.\nReleased under the MIT licence\nCopyright 1999 Example. All Rights Reserved.",
        "# Title\n\n# This file is licensed under the\n# Apache License, v2\n#\nprint(1)\n",
        "It was not released under the MIT License.\nLicensed under CC BY-NC 5.0.",
        "// SPDX-License-Identifier: BSD-3-Clause\nint main;",
    ]
    matches = collect_records(
        find_licences(
            make_documents_df(spark, texts), load_standard_licences(spark)
        ).drop("digest")
    )
    assert sorted(tuple(row.values()) for row in matches) == [
        (0, ALL_RIGHTS_RESERVED, "line", 2),
        (0, "MIT", "line", 1),
        (1, "Apache-2.0", "paragraph", 1),
        (3, "BSD-3-Clause", "line", 0),
    ]


def test_embedded_licence_requires_all_paragraphs_in_consecutive_order(spark):
    def make_source_file(*paragraphs):
        comment = textwrap.indent("\n\n".join(paragraphs), "# ", lambda line: True)
        return f"#!/bin/sh\n# Copyright (c) 2020 A. Example\n{comment}\n\necho hello\n"

    grant, condition, disclaimer = MIT_TERMS.strip().split("\n\n")
    texts = [
        make_source_file(grant, condition, disclaimer),
        make_source_file(
            *(text.replace("\n", " ") for text in (grant, condition, disclaimer) * 2)
        ),
        make_source_file(grant, disclaimer),
        make_source_file(grant, disclaimer, condition),
        make_source_file(grant, condition, "It shall be used for good.", disclaimer),
        make_source_file(grant, condition, condition),
    ]
    docs_df = make_documents_df(spark, texts)
    catalogue_df = load_standard_licences(spark)
    matches = collect_records(
        find_licences(docs_df, catalogue_df.union(catalogue_df)).drop("digest")
    )
    assert sorted(tuple(row.values()) for row in matches) == [
        (0, "MIT", "paragraphs", 1),
        (1, "MIT", "paragraphs", 1),
        (1, "MIT", "paragraphs", 4),
    ]
    for doc_id, row in index_by_doc_id(scan_licences(docs_df, catalogue_df)).items():
        assert (row["licences"], row["is_licence"]) == (["MIT"] * (doc_id < 2), False)


def test_matches_terms_with_substituted_copyright_holder(spark):
    catalogue_df = load_standard_licences(spark)
    terms = (
        catalogue_df.filter("text LIKE '_Redistribution%\n\n3. Neither%'").first().text
    )
    with_holder = terms.replace(
        "of the copyright holder nor", "of Example\nWidgets, Inc.\nnor"
    )
    with_holder = with_holder.replace("THE COPYRIGHT HOLDERS", "EXAMPLE").replace(
        "THE COPYRIGHT HOLDER", "IT"
    )
    bulleted = with_holder.replace("\n\n2.", "\n *").replace("\n\n3.", "\n *")
    texts = [
        with_holder,
        f"A preface.\n{bulleted}\nint main;",
        with_holder.replace("without specific", "with"),
    ]
    scanned = index_by_doc_id(
        scan_licences(make_documents_df(spark, texts), catalogue_df)
    )
    assert [(scanned[n]["licences"], scanned[n]["is_licence"]) for n in range(3)] == [
        (["BSD-3-Clause"], True),
        (["BSD-3-Clause"], False),
        ([], False),
    ]


def test_loads_catalogue_from_folder_and_ignores_blank_entries(spark, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text(
        "Copyright <year> <owner>\n1. Be kind.\n2. Share.\n"
    )
    extra_entries = [
        ("Twin", "be kind, share"),
        ("Blank", " .\n"),
        ("Null", None),
        (None, "other"),
    ]
    catalogue_df = read_licence_folder(spark, str(tmp_path)).union(
        create_local_df(spark, extra_entries * 2, "licence string, text string")
    )
    docs_df = make_documents_df(
        spark, ["(a) Be kind;\n(b) share", "", None, "...", "other"]
    )
    licences_by_id = {
        doc_id: row["licences"]
        for doc_id, row in index_by_doc_id(scan_licences(docs_df, catalogue_df)).items()
    }
    assert licences_by_id == {0: ["Example-1.0", "Twin"], 1: [], 2: [], 3: [], 4: []}


def test_licence_scan_matches_sample_notices_exactly(spark, sample):
    notices = {
        "licensed under the apache license, version 2.0.": "Apache-2.0",
        "licensed under cc by-nc 4.0.": "CC-BY-NC-4.0",
        "this work is licensed under the gnu general public license, version 3.": "GPL-3.0",
        "all rights reserved.": ALL_RIGHTS_RESERVED,
        "released under the mit license.": "MIT",
    }
    scanned = index_by_doc_id(queries.licence_scan(spark, sample.folder))
    assert {name for row in scanned.values() for name in row["licences"]} == set(
        notices.values()
    )
    for doc_id, text in sample.texts.items():
        lines = text.lower().split("\n")
        assert scanned[doc_id]["licences"] == [
            notices[line] for line in notices if line in lines
        ]
