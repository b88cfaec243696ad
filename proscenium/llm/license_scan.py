"""Licence of every file: by the notice in its text, else from the nearest directory above.

A declared SPDX id counts as it stands. Otherwise notices, headers and licence
bodies are templates: wherever a text has the word that marks a template, as many
words around it as the template has are compared with it by the cosine of their
TF-IDF vectors, whatever the line breaks and the text around them. A file without
a notice inherits the licence of the nearest directory on its path that has a
licence file.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version"
)
# Notices, file headers and licence bodies by SPDX id, each after a word that marks it.
TEMPLATES: dict[str, list[tuple[str, str]]] = {
    "Apache-2.0": [
        ("apache", "Licensed under the Apache License, Version 2.0"), ("apache", "Apache License Version 2.0, January 2004"),
        ("reproduction", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. License shall mean the terms and conditions "
                         "for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    ],
    "MIT": [
        ("mit", "Released under the MIT License"), ("mit", "The MIT License (MIT)"), ("mit", "Licensed under the MIT license"),
        ("sublicense", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                       "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
                       "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ],
    "ISC": [("fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                    "provided that the above copyright notice and this permission notice appear in all copies")],
    "GPL-3.0": [
        ("gnu", "This work is licensed under the GNU General Public License, version 3"), ("gnu", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
        ("gnu", _GNU.format("", 3)), ("copyleft", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ],
    "GPL-2.0": [
        ("gnu", "This program is licensed under the GNU General Public License, version 2"), ("gnu", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
        ("gnu", _GNU.format("", 2)), ("contrast", "The licenses for most software are designed to take away your freedom to share and change it. By contrast, "
                                                  "the GNU General Public License is intended to guarantee your freedom to share and change free software"),
    ],
    "LGPL-3.0": [
        ("lesser", "Licensed under the GNU Lesser General Public License, version 3"), ("lesser", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
        ("lesser", _GNU.format("Lesser ", 3)),
    ],
    "BSD-2-Clause": [
        ("bsd", "Licensed under the BSD 2-Clause License"),
        ("redistributions", _BSD + "This software is provided by the copyright holders and contributors as is and any express or implied warranties"),
    ],
    "BSD-3-Clause": [
        ("bsd", "Licensed under the BSD 3-Clause License"), ("bsd", "Use of this source code is governed by a BSD-style license"),
        ("redistributions", _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                                   "derived from this software without specific prior written permission"),
    ],
    "MPL-2.0": [
        ("mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"), ("mozilla", "Mozilla Public License Version 2.0"),
    ],
    "LGPL-2.1": [
        ("lesser", "Licensed under the GNU Lesser General Public License, version 2.1"), ("lesser", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
        ("lesser", _GNU.format("Lesser ", "2.1")),
    ],
    "AGPL-3.0": [
        ("affero", "Licensed under the GNU Affero General Public License, version 3"), ("affero", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
        ("affero", _GNU.format("Affero ", 3)),
    ],
    **{
        f"CC-{code}-4.0": [
            ("cc", f"Licensed under CC {code} 4.0"), ("creative", f"This work is licensed under a Creative Commons Attribution{terms} 4.0 International License"),
            ("creative", f"Licensed under Creative Commons Attribution{terms} 4.0 International"),
            ("creative", f"Creative Commons Attribution{terms} 4.0 International Public License"),
        ]
        for code, terms in {
            "BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
            "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives",
        }.items()
    },
}
# Words that tell related licences apart: a passage has the same ones as its template, or belongs to another licence.
TELLING = ["affero", "lesser", "sharealike", "noderivatives", "noncommercial"]
TELLING_CODES = ["sa", "nd", "nc"]  # after CC only; elsewhere they can be anything
NOTICE = r"(?i)licen[sc]e|copyright|spdx"
DECLARED = r"(?i)SPDX-License-Identifier:[\s(]*([a-z0-9.+-]*[a-z0-9+])"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(([.][a-z]+)?|([-_][a-z0-9]+([.][0-9]+)*)+([.](txt|md|rst|html))?)$"
# A version's last .0 is left out, so that 3.0 and 3 are equal.
BREAK = r"[^a-z0-9.]+|[.]0(?![0-9]|[.][0-9])|[.](?![0-9])"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BREAK), "")


def match_notices(files: DataFrame, key: str, text: str = "text", min_cosine: float = 0.75) -> DataFrame:
    """(key, license, cosine) for files with a declared id or a passage close enough to a template; ties go to the first id.

    Of a declared expression the first id counts, without ``-only``, ``-or-later``
    or ``+``. A passage must name the template's version, and the words that tell
    related licences apart must be the same. The idf of template terms
    counts over all files; other terms weigh as much as a term that no file has.
    """
    session = files.sparkSession
    lines = [(name, mark, line) for name, group in TEMPLATES.items() for mark, line in group]
    split = session.createDataFrame([(i, line) for i, (_, _, line) in enumerate(lines)], "i int, line string").select("i", _terms(F.col("line")).alias("t"))
    terms = {r["i"]: r["t"] for r in split.collect()}
    vocabulary = sorted({t for words in terms.values() for t in words})
    n = files.count()
    used = files.select(F.explode(F.array_intersect(_terms(F.col(text)), F.array(*[F.lit(t) for t in vocabulary]))).alias("term"))
    counted = {r["term"]: r["count"] for r in used.groupBy("term").count().collect()}  # a row for each template term at most
    idf = {t: math.log((n + 1) / (counted.get(t, 0) + 1)) + 1 for t in vocabulary}
    rare = math.log(n + 1) + 1

    def template(i: int) -> tuple:
        license, mark, _ = lines[i]
        counts = Counter(terms[i])
        telling = sorted(set(terms[i]) & set(TELLING + TELLING_CODES * (mark == "cc")))
        return (license, mark, telling, terms[i].index(mark), len(terms[i]), next((t for t in terms[i] if t[0].isdigit()), None), list(counts),
                [(t, idf[t], c * idf[t]) for t, c in counts.items()], math.sqrt(sum((c * idf[t]) ** 2 for t, c in counts.items())))

    model = session.createDataFrame(
        [template(i) for i in range(len(lines))],
        "license string, mark string, telling array<string>, at int, size int, version string, names array<string>, model array<struct<t:string,idf:double,w:double>>, norm double",
    )
    reach = max(len(t) for t in terms.values())
    notices = files.where(F.col(text).rlike(NOTICE)).select(F.col(key), F.col(text).alias("text"))
    # Each marking word with the words around it, as far as the longest template reaches.
    marked = F.filter(F.transform("terms", lambda t, i: F.struct(t.alias("mark"), i.alias("i"))), lambda x: x["mark"].isin(sorted({m for _, m, _ in lines})))
    around = F.transform(marked, lambda x: F.struct(
        x["mark"].alias("mark"), F.least(x["i"], F.lit(reach)).alias("before"),
        F.slice("terms", F.greatest(x["i"] - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near")))
    places = notices.select(key, _terms(F.regexp_replace("text", r"(?i)gnu\s+library", "gnu lesser")).alias("terms")).select(key, F.explode(F.array_distinct(around)).alias("x")).select(key, "x.*")
    start = F.col("before") - F.col("at")
    count = lambda terms, t: F.size(F.filter(terms, lambda x: x == t)).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    passages = (
        places.join(F.broadcast(model), "mark")
        .withColumn("words", F.slice("near", F.greatest(start, F.lit(0)) + 1, F.col("size") + F.least(start, F.lit(0))))
        .where(F.col("version").isNull() | F.array_contains("words", F.col("version")))
        .where(F.col("telling") == F.array_sort(F.array_distinct(F.filter("words", lambda w: w.isin(TELLING) | ((F.col("mark") == "cc") & w.isin(TELLING_CODES))))))
        .withColumn("found", F.transform("model", lambda m: F.struct((count(F.col("words"), m["t"]) * m["idf"]).alias("v"), m["w"].alias("w"))))
        .withColumn("other", F.filter("words", lambda t: ~F.array_contains("names", t)))
    )
    own = total(F.transform("found", lambda x: x["v"] * x["v"])) + rare**2 * total(F.transform(F.array_distinct("other"), lambda t: F.pow(count(F.col("other"), t), F.lit(2.0))))
    cosine = F.round(total(F.transform("found", lambda x: x["v"] * x["w"])) / F.col("norm") / F.sqrt(own), 6)
    close = passages.select(key, "license", cosine.alias("cosine")).where(F.col("cosine") >= min_cosine)
    declared = F.regexp_replace(F.regexp_extract("text", DECLARED, 1), r"(?i)(-only|-or-later|[+])$", "")
    known = F.create_map(*[F.lit(x) for name in TEMPLATES for x in (name.lower(), name)])
    stated = notices.select(key, declared.alias("id")).where("id <> ''").select(key, F.coalesce(known[F.lower("id")], "id").alias("license"), F.lit(2.0).alias("cosine"))
    best = close.unionByName(stated).groupBy(key).agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("b"))
    return best.select(key, F.col("b.license").alias("license"), F.least(-F.col("b.c"), F.lit(1.0)).alias("cosine"))


def scan_licenses(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """(key, path, license, cosine, source) for every file; ``source`` is ``notice``, ``directory`` or null.

    A directory with licence files of several licences passes on the first id in
    order. Files with a null path inherit nothing; null and empty texts have no
    notice of their own. Keys are unique; other columns are ignored.
    """
    own = files.select(F.col(key), F.col(path).alias("path")).join(match_notices(files, key, text), key, "left")
    folder = F.regexp_replace(F.coalesce("path", F.lit("")), "[^/]*$", "")
    placed = own.withColumn("folder", folder)
    giving = placed.where(F.col("license").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(F.col("folder").alias("above")).agg(F.min("license").alias("given"))
    folders = placed.select("folder").distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda i: F.when(i == 0, "").otherwise(
        F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/"))))).alias("above"))
    nearest = above.join(giving, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    inherited = F.when(F.col("path").isNotNull(), F.col("given"))
    return placed.join(nearest, "folder", "left").select(
        key, "path", F.coalesce("license", inherited).alias("license"), "cosine",
        F.when(F.col("license").isNotNull(), "notice").when(inherited.isNotNull(), "directory").alias("source"),
    )
