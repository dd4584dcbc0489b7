"""Tests for license detection. Notices are abridged and copyright holders are fictional."""

from basketline.llm.documents import read_documents
from basketline.llm.licenses import scan_licenses
from basketline.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    random_text,
    records,
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software, subject to the following conditions:

"""
MIT_CONDITION = """The above copyright notice and this permission notice shall be
included in all copies.
"""
BSD_GRANT = """Copyright (c) 2020 Example Inc. and friends.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright\n   notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. Neither name may be used to endorse or promote products derived from this software.\n"
MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
GNU_HEADER = """This library is free software; you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation; either version 2.1 of the License, or
(at your option) any later version."""


def comment_out(text: str, prefix: str) -> str:
    return "".join(f"{prefix} {line}\r\n" for line in text.splitlines())


CASES = {
    MIT_GRANT + MIT_CONDITION: ["MIT"],
    comment_out(MIT_GRANT + MIT_CONDITION, "//").upper(): ["MIT"],
    " ".join((MIT_GRANT + MIT_CONDITION).split()): ["MIT"],
    MIT_GRANT
    + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.': ["MIT-0"],
    MIT_CONDITION + MIT_GRANT: [],
    MIT_GRANT + "You must also send a postcard. " + MIT_CONDITION: [],
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    comment_out(
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE, " *"
    ): ["BSD-3-Clause"],
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ["LicenseRef-All-Rights-Reserved"],
    comment_out(GNU_HEADER, "#"): ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licence: GPLv2+": ["GPL-2.0-or-later"],
    "code();\n// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    'Licensed under the Apache License, Version 2.0 (the "License").': ["Apache-2.0"],
    "Licensed under the Apache License, Version 2.5.": [],
    MPL_HEADER: ["MPL-2.0"],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "Licensed under CC BY-NC 4.0.\nText.\nReleased under the MIT License.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "© 2021 Example\nAll rights reserved\nReleased under the MIT License": ["MIT"],
    "This is not licensed under the MIT License.": [],
    "The book was published by the MIT Press.": [],
    "The school is governed by the MIT Corporation.": [],
    "// SPDX-License-Identifier: MIT\npragma solidity ^0.8.0;": ["MIT"],
    "Name: example\nLicense: ISC\nVersion: 1": ["ISC"],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: GPL-2.0-only AND BSD-3-Clause": [
        "BSD-3-Clause",
        "GPL-2.0-only",
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later OR MIT": ["GPL-2.0-or-later", "MIT"],
    "Licensed under the ISC licence or, at your option, under the MPL 2.0.": [
        "ISC",
        "MPL-2.0",
    ],
    "License: MPL 1.1, GPL 2.0 and/or LGPL 2.1.": [
        "GPL-2.0-only",
        "LGPL-2.1-only",
        "MPL-1.1",
    ],
    "Code is released under CC0, and art is available under CC BY 4.0.": [
        "CC-BY-4.0",
        "CC0-1.0",
    ],
    "Licensed under the MIT License and not under the GPL 3.": ["MIT"],
    "Licensed under Apache 2.0 and the MIT Press has a copy.": ["Apache-2.0"],
    "She studied at MIT and has a driving licence.": [],
    random_text(1, 100_000)
    + ".\nAll rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "All rights reserved. " * 3_000: ["LicenseRef-All-Rights-Reserved"],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


def test_detects_licenses_by_sentence_sequence(spark):
    actual = collect_column(
        scan_licenses(make_documents(spark, list(CASES))), "licenses"
    )
    assert actual == list(CASES.values())


def test_sentence_ids_preserve_order_and_include_unknown_legal_sentences(spark):
    text = f"The software is available now. {BSD_GRANT}{BSD_SOURCE_CLAUSE}No licence is granted on Sundays."
    assert collect_column(
        scan_licenses(make_documents(spark, [text, None])), "sentence_ids"
    ) == [
        ["Copyright", "AllRightsReserved", "BsdGrant", "BsdSource", "Unknown"],
        [],
    ]


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {"Use": "you may use this", "Cake": "you owe me a cake"}
    docs = make_documents(
        spark, ["You may use this. You owe me a CAKE!", "You owe me a cake."]
    )
    scanned_df = scan_licenses(
        docs, sentence_patterns, [("Cakeware", ["Use", "Cake"])], ["you"]
    )
    assert collect_column(scanned_df, "licenses") == [["Cakeware"], []]


def test_detects_sample_corpus_licenses_without_false_positives(spark, sample_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = collect_column(read_documents(spark, sample_dir("sf0.01")), "text")
    expected = [
        ",".join(spdx_id for spdx_id in notices if notices[spdx_id] in text)
        for text in texts
    ]
    actual = records(document_licenses(spark, sample_dir("sf0.01")))
    assert [row["licenses"] for row in actual] == expected
    assert set(notices) <= set(expected)
