"""Tests for license scanning. The notices are synthetic, based on the public license texts."""

import pytest

from fleetsieve.llm import queries
from fleetsieve.llm.license_rules import LICENSE_PHRASES, LicenseRule, LicensePhrase
from fleetsieve.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_dicts

BSD = """/* Copyright (c) 2011, Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
"""
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of it must say so.\n"
)
NON_ENDORSEMENT_CLAUSE = """ * Neither the name of Example Org nor those of its contributors may be used to
 * endorse or promote products derived from this software without written permission. */"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining it.\n#\n"
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included in it.\n"
)
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """; This program is free software: you can redistribute it and/or modify it under the
; terms of the GNU General Public License as published by the Free Software Foundation, either
; version 2 of the License, or (at your option) any later version."""
SHORT_STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
LICENSE_CASES = {
    **SHORT_STATEMENTS,
    BSD: "BSD-2-Clause",
    BSD + NON_ENDORSEMENT_CLAUSE: "BSD-3-Clause",
    BSD + ADVERTISING_CLAUSE + NON_ENDORSEMENT_CLAUSE: "BSD-4-Clause",
    MIT_GRANT + MIT_NOTICE + AS_IS: "MIT",
    MIT_GRANT + AS_IS: "MIT-0",
    MIT_NOTICE + MIT_GRANT: "UNKNOWN",
    GPL_HEADER: "GPL-2.0-or-later",
    "// SPDX-License-Identifier: LGPL-2.1+\nint x;": "LGPL-2.1-or-later",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "MIT",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "distributed under the AGPLv3": "AGPL-3.0-only",
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not, ask.": "MPL-2.0",
    "Text is available under the Creative Commons Attribution-ShareAlike Licence.": "CC-BY-SA",
    "See https://creativecommons.org/licenses/by-nc-nd/3.0/ for more": "CC-BY-NC-ND-3.0",
    "This photo is in the public domain.": "LicenseRef-Public-Domain",
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!": "MIT",
    "© 2020 Beispiel. Alle Rechte vorbehalten.": "LicenseRef-All-Rights-Reserved",
    f"Released under the MIT License. {prose(0, 99)} Licensed under the GPL v2.": "GPL-2.0-only",
    "This file is covered by the GNU GPL v3.": "GPL-3.0-only",
    "Use is governed by the MPL 2.0.": "MPL-2.0",
    "Use is subject to the terms of CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "(c) 2020 Foo. All rights reserved. Released under the MIT License.": "MIT",
    BSD
    + NON_ENDORSEMENT_CLAUSE.replace(" without written permission", ""): "BSD-3-Clause",
    "Licensed under the Example Community License.": "UNKNOWN",
    "This is not licensed under the MIT License.": None,
    "We compared the Apache License, Version 2.0 with the GPL at MIT, mit Erfolg.": None,
    "Copyright 2019 Example Org.": None,
    **dict.fromkeys(EDGE_CASE_TEXTS),
}
GRANT_PHRASES = (
    *("licensed under", "released under", "distributed under", "published under"),
    *("available under", "provided under", "offered under", "modify it under"),
    *("governed by", "covered by", "subject to the terms of"),
    *("SPDX-License-Identifier:", "License:", "Licence:"),
)
LICENSE_NAMES = (
    *(
        name + version
        for name in ("AGPL", "LGPL", "GPL")
        for version in ("", "v3", " 3+")
    ),
    *(
        "Apache 2.0",
        "Apache License",
        "MPL 2.0",
        "EPL 1.0",
        "3-Clause BSD",
        "BSD License",
    ),
    *("MIT", "MIT License", "ISC", "Unlicense", "CC0", "the Example License"),
    *(
        f"CC BY{terms}{version}"
        for terms in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
        for version in ("", " 4.0")
    ),
)
# Each fragment has only the words needed to match its phrase, so no extra word can match a keyword.
CLAUSE_FRAGMENTS = (
    "is hereby granted, free of charge, to any person obtaining",
    "above (c) notice and this permission notice shall be included",
    "granted, free of charge, to any person or organization obtaining",
    "permission to use, copy, modify and distribute this software",
    "above (c) notice and this permission notice appear in all copies",
    "redistribution and use in source and binary forms are permitted",
    "redistributions of source code must retain the above (c)",
    "redistributions in binary form must reproduce the above (c)",
    "all advertising materials mentioning features or use",
    "be used to endorse or promote products derived from this software",
    "permission is granted to anyone to use this software for any",
    "the origin of this software must not be misrepresented",
    "free and unencumbered software released into the public domain",
    "provided as is, no warranty",
    "or any later version",
    "creativecommons.org/publicdomain/zero",
    "creativecommons.org/licenses/by/4.0",
    "placed in the public domain",
    *("all rights reserved", "alle Rechte vorbehalten", "tous droits réservés"),
    *("todos los derechos reservados", "copyright 2020", "© 2020", "(c) 2020"),
)


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row["text"]: row
        for row in collect_dicts(
            scan_licenses(documents(spark, enumerate(LICENSE_CASES)))
        )
    }


@pytest.mark.parametrize("text", LICENSE_CASES, ids=range(len(LICENSE_CASES)))
def test_reports_most_restrictive_declared_license(scanned, text):
    assert scanned[text]["license"] == LICENSE_CASES[text], scanned[text][
        "license_sentences"
    ]


def test_reports_all_licenses_matched_sentences_and_category(scanned):
    dual_licensed = scanned["SPDX-License-Identifier: MIT OR Apache-2.0"]
    assert dual_licensed["licenses"] == ["MIT", "Apache-2.0"]
    assert scanned[BSD]["licenses"] == ["BSD-2-Clause"]
    assert scanned[GPL_HEADER]["license_sentences"] == ["GPL:2", "OR_LATER"]
    texts = GPL_HEADER, "Licensed under CC BY-NC 4.0.", MIT_NOTICE + MIT_GRANT, None
    categories = [scanned[text]["license_category"] for text in texts]
    assert categories == ["copyleft", "non_commercial", "unknown", "none"]


def test_keyword_prefilter_has_no_false_negatives(spark):
    plain = [
        *CLAUSE_FRAGMENTS,
        *(f"{grant} {name}" for grant in GRANT_PHRASES for name in LICENSE_NAMES),
    ]
    wrapped = [text.upper().replace(" ", "\n * ") for text in plain]
    docs = documents(spark, enumerate([*plain, *wrapped]))
    # An empty keyword matches every sentence, which disables the prefilter.
    unfiltered = {
        row["text"]: row for row in collect_dicts(scan_licenses(docs, keywords=[""]))
    }
    matched = {
        name.split(":")[0]
        for row in unfiltered.values()
        for name in row["license_sentences"]
    }
    assert matched == {phrase.identifier.split(":")[0] for phrase in LICENSE_PHRASES}
    mismatches = [
        row["text"]
        for row in collect_dicts(scan_licenses(docs))
        if row != unfiltered[row["text"]]
    ]
    assert not mismatches, f"{len(mismatches)} of {len(unfiltered)} statements"


def test_supports_custom_phrases_and_rules(spark):
    docs = documents(spark, [(None, "For INTERNAL use only!")] * 2)
    phrases = [LicensePhrase("IN", "internal use only")]
    rules = [LicenseRule("In house", "proprietary", "<IN>")]
    result = scan_licenses(docs, phrases, rules, ["internal"])
    assert [row.license for row in result.collect()] == ["In house"] * 2


def test_query_detects_all_statements_without_false_positives(
    spark, corpus, corpus_rows
):
    result = queries.license_scan(spark, corpus.path)
    detected = {row["doc_id"]: set(row["licenses"]) for row in collect_dicts(result)}
    assert len(detected) == len(corpus_rows) and any(detected.values())
    for doc_id, text in corpus_rows:
        assert detected[doc_id] >= {
            name for line, name in SHORT_STATEMENTS.items() if line in text
        }
        assert (
            not detected[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
