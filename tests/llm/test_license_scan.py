"""Licences stated in other ways than in one line of their own; the files are made up."""

from proscenium.llm import license_scan


def test_notices_across_lines_bodies_and_declared_ids(spark):
    mit = dict(license_scan.TEMPLATES["MIT"])["sublicense"].replace(", ", ",\n")
    two, three = (dict(license_scan.TEMPLATES[f"BSD-{n}-Clause"])["redistributions"].replace(". ", ".\n\n* ") for n in (2, 3))
    long = "much is said here about the hall and its seats " * 5
    cases = [
        ("a/LICENSE", f"Copyright (c) 2020 Somebody\n\n{mit}", "MIT"), ("a/x.py", "print(1)", "MIT"),
        ("b/LICENSE", f"Copyright 2019 Somebody\n{two}", "BSD-2-Clause"), ("c/LICENSE", f"Copyright 2019 Somebody\n{three}", "BSD-3-Clause"),
        ("d/1.c", "// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"), ("d/2.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        ("d/3.c", "# SPDX-License-Identifier: Zlib", "Zlib"), ("d/4.c", f"{long}licensed under the Apache License, Version 2.0, and {long}", "Apache-2.0"),
        ("d/5.c", " * This program is licensed under the GNU General Public License,\n * version 3.0\n", "GPL-3.0"),
        ("d/6.c", " * This program is licensed under the GNU General Public License,\n * version 2\n", "GPL-2.0"),
        ("d/7.c", "Licensed under the Apache License, Version 1.1", None), ("d/8.c", "a license for die Halle mit Sitzen", None),
    ]
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(cases)], "doc_id long, path string, text string")
    assert {r.path: r.license for r in license_scan.scan_licenses(files).collect()} == {path: license for path, _, license in cases}


def test_each_notice_gets_its_own_licence_and_relatives_get_none(spark):
    rows = [(f"{name}/{i}.txt", f"Copyright Somebody.\n{line}.\n", name) for name, lines in license_scan.TEMPLATES.items() for i, (_, line) in enumerate(lines)]
    rows += [(f"other/{i}.txt", text, None) for i, text in enumerate([
        "Licensed under the GNU Library General Public License, version 2", "GNU Free Documentation License, Version 1.3, 3 November 2008",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "Licensed under the Affero General Public License, version 1",
    ])]
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(rows)], "doc_id long, path string, text string")
    assert {r.path: r.license for r in license_scan.scan_licenses(files).collect()} == {path: license for path, _, license in rows}


def test_named_licence_files_pass_their_licence_on(spark):
    rows = [(1, "a/LICENSE-MIT", "The MIT License (MIT)"), (2, "a/b.c", "int x;"), (3, "c/LICENSE-APACHE-2.0.txt", "Apache License Version 2.0, January 2004"), (4, "c/d.c", ""),
            (5, "e/license-checker.py", "# Released under the MIT License"), (6, "e/f.c", "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: r.license for r in found.collect()} == {1: "MIT", 2: "MIT", 3: "Apache-2.0", 4: "Apache-2.0", 5: "MIT", 6: None}
