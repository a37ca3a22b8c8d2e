"""Licence detection tests. The notices and copyright holders are fictional but use standard licence wording."""

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_text,
)
from tideloom.llm import queries
from tideloom.llm.licences import scan_licences

COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Org. All rights reserved.\n"
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided:\n"
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from\n * this software.\n"
GPL_3_TEXT = (
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
    + "This License explicitly affirms your unlimited permission to run the unmodified Program. "
    * 120
    + "You have permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero "
    "General Public License.\n\nEND OF TERMS AND CONDITIONS\n\n"
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
NOTICES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_GRANT: [],
    COPYRIGHT_NOTICE: ["All-Rights-Reserved"],
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this. The above copyright notice "
    "and this permission notice shall be included in all copies.": ["MIT"],
    "You can modify it under the terms of the GNU General Public License as published by the Free Software\nFoundation;"
    " either version 2 of the License.": ["GPL-2.0"],
    "Released under the GNU Lesser General Public Licence v2.1.": ["LGPL-2.1"],
    "distributed under GPLv3": ["GPL-3.0"],
    "Released under the GPL.": ["GPL"],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint main() {}": [
        "Apache-2.0",
        "MIT",
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "LICENSED UNDER A CREATIVE COMMONS ATTRIBUTION-NONCOMMERCIAL-SHAREALIKE 4.0 LICENSE": [
        "CC-BY-NC-SA-4.0"
    ],
    "Text is available under CC BY-SA.": ["CC-BY-SA"],
    GPL_3_TEXT: ["GPL-3.0"],
    GPL_3_TEXT * 40 + "The server is released under the AGPL.": ["AGPL-3.0", "GPL-3.0"],
    "Apache License\nVersion 2.0, January 2004\n\n"
    + GPL_3_TEXT: ["Apache-2.0", "GPL-3.0"],
    "SPDX-License-Identifier: GPL-2.0 OR MIT": ["GPL-2.0", "MIT"],
    "The contents of this file are subject to the Mozilla Public License Version 1.1. You may obtain a copy of the "
    "License.\n\n" + COPYRIGHT_NOTICE: ["MPL-1.1"],
    f"PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2\n\n{COPYRIGHT_NOTICE}By copying, installing or otherwise using Python, "
    "Licensee agrees to be bound by this License Agreement.": ["PSF-2.0"],
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version 1.3.": ["GFDL"],
    ISC_GRANT + 'hereby granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS".': ["0BSD"],
    ISC_GRANT
    + "hereby granted, provided that the above copyright notice and this permission notice appear in all "
    'copies.\n\nTHE SOFTWARE IS PROVIDED "AS IS".': ["ISC"],
    "Licensed under either of\n\n * Apache License, Version 2.0 (LICENSE-APACHE or http://example.org/a/LICENSE-2.0)\n"
    " * MIT license (LICENSE-MIT or http://example.org/b)\n\nat your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "## License\n\nMIT\n\n## Thanks": ["MIT"],
    "## License\n\nWe have long thought about the Apache License 2.0 but have not decided.": [],
    '{"name": "x",\n  "license": "MIT",\n  "private": false}': ["MIT"],
    'license = "Apache-2.0"': ["Apache-2.0"],
    "This project is MIT licensed.": ["MIT"],
    "This project is not MIT licensed.": [],
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": [
        "BSD"
    ],
    "Licensed under the Apache License.": ["Apache"],
    "This work is licensed under https://creativecommons.org/licenses/by-nc/4.0/": [
        "CC-BY-NC-4.0"
    ],
    "Released under version 3 of the GNU General Public License.": ["GPL-3.0"],
    "Alle Rechte vorbehalten.": ["All-Rights-Reserved"],
    "Tous droits réservés.": ["All-Rights-Reserved"],
    "Todos los derechos reservados.": ["All-Rights-Reserved"],
    "The photo is available under glass at MIT.": [],
    "This is not licensed under the MIT License.": [],
    "We discussed the Apache License, Version 2.0 and my driving licence.": [],
    "Er kam mit dem Zug.": [],
    generate_text(50_000, 0) + "\nReleased under the MIT License": ["MIT"],
}
SAMPLE_LINES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def test_identifies_licences_by_sentence_content_and_order(spark):
    rows = collect_sorted(scan_licences(make_documents_df(spark, list(NOTICES))))
    assert [row["licenses"] for row in rows] == list(NOTICES.values())
    assert rows[1]["sentence_ids"] == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert rows[-3]["sentence_ids"] == ["unknown"]


def test_assigns_most_restrictive_category_and_null_for_edge_case_rows(spark):
    docs = make_documents_df(
        spark,
        [
            "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
            *EDGE_CASE_TEXTS,
        ],
    )
    rows = collect_sorted(
        scan_licences(
            docs.union(docs).withColumns(
                {"licenses": F.lit(1), "sentence_ids": F.lit(2)}
            )
        )
    )
    assert rows[::2] == rows[1::2]
    actual = [(row["licenses"], row["category"]) for row in rows[::2]]
    assert actual == [(["CC-BY-NC-4.0", "MIT"], "non_commercial")] + [([], None)] * len(
        EDGE_CASE_TEXTS
    )


def test_query_detects_licences_in_sample_documents(spark, sample_dir):
    docs = collect_sorted(queries.read_input(spark, sample_dir, "documents"))
    expected = [
        [licence for line, licence in SAMPLE_LINES.items() if line in doc["text"]]
        for doc in docs
    ]
    assert (
        any(expected)
        and [
            row["licenses"]
            for row in collect_sorted(queries.licence_scan(spark, sample_dir))
        ]
        == expected
    )
