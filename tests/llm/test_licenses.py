"""License detection tests. The notices are synthetic, based on each license's standard wording."""

import re

from airtally.llm import queries
from airtally.llm.licenses import scan_licenses
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    get_final_plan,
    load_sample_documents,
)

BSD_GRANT = """Copyright (c) 2020 Nobody. All rights reserved.

 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met: """
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice. "
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software. "
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "This permission notice shall be included in all copies or substantial portions. "
)

LICENSE_CASES = {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: (["All-Rights-Reserved"], "proprietary"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    "RELEASED under\nthe  MIT licence": (["MIT"], "permissive"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "// SPDX-License-Identifier: GPL-2.0-only": (["GPL-2.0"], "copyleft"),
    "Distributed under the GNU Lesser General Public License.": (["LGPL"], "copyleft"),
    "Available under CC BY 4.0. Data licensed under CC BY-NC-SA.": (
        ["CC-BY", "CC-BY-NC-SA"],
        "restricted",
    ),
    f"{LONG_TEXT}\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under the Tea Drinkers License.": ([], "unknown"),
    "She studied under a professor at MIT, right?": ([], "none"),
}


def test_classifies_licenses_by_clause_text_and_order(spark):
    licenses_df = scan_licenses(documents(spark, enumerate(LICENSE_CASES))).orderBy(
        "doc_id"
    )
    assert to_tuples(licenses_df.select("licenses", "category")) == list(
        LICENSE_CASES.values()
    )


def test_detects_no_licenses_in_edge_cases(spark):
    licenses_df = scan_licenses(documents(spark, EDGE_CASE_DOCS))
    assert to_multiset(licenses_df.selectExpr("size(licenses)", "category")) == {
        (0, "none"): len(EDGE_CASE_DOCS)
    }
    assert to_tuples(scan_licenses(documents(spark, []))) == []


def test_detects_sample_licenses_in_single_stage(spark, sample):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    licenses_df = queries.document_licenses(spark, sample)
    assert not re.search("Exchange|Python|Arrow", get_final_plan(licenses_df))
    assert {row.doc_id: row.licenses for row in licenses_df.collect()} == {
        doc_id: [
            name for name, notice in notices.items() if notice in " ".join(text.split())
        ]
        for doc_id, text in load_sample_documents(sample)
    }
