"""Licence lookup with copies that differ in what the canonical form folds."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tidemark.llm import license_scan
from tidemark.llm.license_scan import KNOWN, scan


def test_copies_notices_and_odd_rows(make_docs):
    mit, isc = KNOWN[0][1], KNOWN[1][1]
    changed = "The MIT License (MIT)\n\nCopyright (c) 2020 Jane Doe\n\n" + mit.upper().replace(", ", " ,\n * ").replace("SUBLICENSE", "Sublicence")
    rows = [(1, mit), (2, changed), (3, isc.replace(" and ", " or ", 1)), (4, "Some prose.\nReleased under the mit licence\n\nAll rights reserved"),
            (5, None), (6, ""), (7, "..."), (8, "word " * 100_000), (1, mit), (None, isc), (9, mit + " And more.")]
    got = sorted(((r.doc_id or 0, r.license, r.notices) for r in scan(make_docs(rows).withColumn("license", F.lit("clash"))).collect()))
    assert [g[:2] for g in got] == [(0, "ISC"), (1, "MIT"), (1, "MIT"), (2, "MIT"), *[(i, None) for i in range(3, 10)]]
    assert {g[0]: g[2] for g in got if g[2]} == {4: ["MIT", "all-rights-reserved"]}


def test_empty_table_own_list_and_plan(make_docs):
    assert scan(make_docs([])).count() == 0
    found = scan(make_docs([(1, "My own TERMS!")]), [("own", "my own terms")])
    assert found.first().license == "own"
    assert "Python" not in found._jdf.queryExecution().toString()


def test_every_licence_line_of_the_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).where("text rlike '(?i)licen[cs]e|rights reserved'").distinct()
    found = {r.doc_id: r.notices for r in scan(lines.select(F.col("text").alias("doc_id"), "text")).collect()}
    assert len(found) >= 5 and all(found.values()), found
    assert found["Licensed under CC BY-NC 4.0."] == ["CC-BY-NC-4.0"]


def test_forms_of_notices(make_docs):
    lines = {"This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
             "Released under CC BY-SA 3.0": "CC-BY-SA-3.0", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
             "# This program is distributed under the terms of the GNU GPLv3.": "GPL-3.0", "License: BSD-3-Clause": "BSD-3-Clause",
             "Licensed under the Mozilla Public License, v. 2.0": "MPL-2.0", "Licensed under the Apache License, Version 2.0 (mostly)": None}
    got = {r.doc_id: r.notices for r in scan(make_docs([(i, f"Prose.\n{line}\nMore.") for i, line in enumerate(lines)])).collect()}
    assert [got[i] for i in range(len(lines))] == [[name] if name else [] for name in lines.values()]


def test_entire_texts_of_common_licences(make_docs):
    texts = {p.stem: p.read_text() for p in Path(license_scan.__file__).with_name("licenses").glob("*.txt")}
    assert {"BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"} <= set(texts)
    names = sorted(texts)
    own = texts["BSD-3-Clause"].replace("the copyright holder nor", "Acme Corp. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ACME CORP.") \
        .replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    rows = [*((i, texts[n]) for i, n in enumerate(names)), (100, "BSD 3-Clause License\n\nCopyright (c) 2020, Acme Corp.\nAll rights reserved.\n\n" + own),
            (101, texts["Apache-2.0"].partition("   APPENDIX")[0]), (102, texts["GPL-2.0"].replace("https:", "http:") + "\nAnd more.")]
    got = {r.doc_id: r.license for r in scan(make_docs(rows)).collect()}
    assert got == {**dict(enumerate(names)), 100: "BSD-3-Clause", 101: "Apache-2.0", 102: None}
