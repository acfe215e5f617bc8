"""Tests for sentence-based license detection."""

import pytest

from skywx.llm.license_scan import scan_licenses
from tests.comparison import get_physical_plan
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents

BSD_GRANT_CLAUSE = (
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n *\n"
)
SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software, to use it.\n"
    "# The above notice and this permission notice shall be included in\n# all copies or substantial portions of it."
)
CASES = [
    ("Released under the MIT License.", ["MIT"]),
    ("Some words\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0", ["Apache-2.0"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
    ),
    ("Distributed under the GNU Lesser General Public License v2.1.", ["LGPL-2.1"]),
    ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    ("License: AGPLv3", ["AGPL-3.0"]),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 license.",
        ["CC-BY-SA-3.0"],
    ),
    (f"{LONG_TEXT}\nAll rights reserved.", ["All-Rights-Reserved"]),
    (MIT, ["MIT"]),
    (
        f"Copyright 2020 Nobody. All rights reserved.\n{BSD_GRANT_CLAUSE}{SOURCE}{BSD_BINARY_CLAUSE}{BSD_NON_ENDORSEMENT_CLAUSE}",
        ["BSD-3-Clause"],
    ),
    (BSD_GRANT_CLAUSE + SOURCE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"]),
    (BSD_GRANT_CLAUSE + BSD_BINARY_CLAUSE + SOURCE, []),
    (BSD_GRANT_CLAUSE + SOURCE, []),
    ("This is not licensed under the MIT License.", []),
    ("They studied at MIT and have a driving licence.", []),
    (
        "Released under the MIT License\nLicensed under CC BY-NC 4.0. Released under MIT.",
        ["MIT", "CC-BY-NC-4.0"],
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(text for text, _ in CASES)])
    ).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_from_notices_and_full_texts(scanned, number):
    assert [row.licenses for row in scanned if row.doc_id == number] == [
        CASES[number][1]
    ]


def test_reports_most_restrictive_license_and_counts_unknown_sentences(scanned):
    results_by_id = {
        row.doc_id: (row.license, row.category, row.n_unknown) for row in scanned
    }
    assert results_by_id[len(CASES) - 1] == ("CC-BY-NC-4.0", "restricted", 0)
    assert results_by_id[len(CASES) - 2] == (None, None, 1)


def test_edge_case_rows_are_returned_without_license(scanned):
    edge_case_results = [
        row[1:] for row in scanned if row.doc_id is None or row.doc_id > 9000
    ]
    assert edge_case_results == [(None, None, [], [], 0)] * len(EDGE_CASE_ROWS)


def test_scan_licenses_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
