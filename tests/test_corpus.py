"""Corpus mining steps on hand-built files and notebook lines.

The file contents here are made up for the tests.
"""

from __future__ import annotations

import json


from kestrel.operators import corpus as C


def _lines(spark, texts, cell_type="code"):
    return spark.createDataFrame([("n.ipynb", 0, cell_type, i, t) for i, t in enumerate(texts)],
                                 "path string, cell int, cell_type string, line int, text string")


def test_normalize_imports(spark):
    lines = _lines(spark, ["import a.b as c\n", "from m import x, y as z", "import asyncio",
                           "    import os", "from . import q", "import a, b  # two", "from p import (u,",
                           "import numpy as np, pandas"])
    got = sorted((r.line, r.name) for r in C.normalize_imports(C.import_lines(lines)).collect())
    assert got == [(0, "a.b"), (1, "m.x"), (1, "m.y"), (2, "asyncio"), (5, "a"), (5, "b"),
                   (6, "p.u"), (7, "numpy"), (7, "pandas")]


def test_import_parts(spark):
    lines = _lines(spark, ["import a.b.c.d"])
    r = C.normalize_imports(C.import_lines(lines)).first()
    assert (r.library, r.module, r.element) == ("a", "b", "c")


def test_presence_is_exact_match(spark):
    imports = spark.createDataFrame([("f1", "requests"), ("f2", "re")], "path string, library string")
    wide = {r.path: (r.p0, r.p1) for r in C.presence_wide(imports, "library", ["re", "requests"]).collect()}
    assert wide == {"f1": (0, 1), "f2": (1, 0)}


def test_data_file_literals(spark):
    lines = _lines(spark, ["f('a.csv', 'b.txt')", "f('data/x.csv')", "g(\"A.CSV\")", "h(|c.json|)",
                           "again('a.csv')"])
    got = sorted(r.literal for r in C.data_file_literals(lines).collect())
    assert got == ["A.CSV", "a.csv", "|c.json|"]


def test_notebook_sources_as_list_or_string(spark):
    good = json.dumps({"cells": [{"cell_type": "code", "source": ["import a\n", "x = 1"]},
                                 {"cell_type": "markdown", "source": "# T\nbody\n"}]})
    rows = [("g.ipynb", good), ("bad.ipynb", good[:40]), ("old.ipynb", json.dumps({"worksheets": []}))]
    parsed = C.parse_notebooks(spark.createDataFrame(rows, "path string, content string"))
    reasons = {r.path: r.reason for r in parsed.collect()}
    assert reasons == {"g.ipynb": None, "bad.ipynb": "unparsable", "old.ipynb": "no cells"}
    got = [(r.cell, r.cell_type, r.line, r.text) for r in
           C.notebook_lines(parsed).orderBy("cell", "line").collect()]
    assert got == [(0, "code", 0, "import a\n"), (0, "code", 1, "x = 1"),
                   (1, "markdown", 0, "# T\n"), (1, "markdown", 1, "body\n")]


def test_markdown_line_counts(spark):
    rows = [("a.md", "# h\nx\n"), ("b.md", "# h\r\nx\r\n"), ("c.md", ""), ("d.md", "one")]
    got = {r.path: (r.lines, r.headings) for r in
           C.markdown_stats(spark.createDataFrame(rows, "path string, content string")).collect()}
    assert got == {"a.md": (2, 1), "b.md": (2, 1), "c.md": (0, 0), "d.md": (1, 0)}


def test_corpus_files(spark):
    rows = [("o/r/a.py", "x", None), ("o/r/a.py", "x", None), ("o/r/node_modules/b.py", "x", None), ("errors.txt", "x", None),
            ("o/r/c.py", None, "404"), ("o/r/d.Rmd", "x", None), ("o/r/.ipynb_checkpoints/e.ipynb", "{}", None),
            ("o/r/s p/é.f.md", "", None)]
    df = spark.createDataFrame([(p, c, e, None) for p, c, e in rows],
                               "path string, content string, fetch_error string, fetched_at timestamp")
    got = sorted(map(tuple, C.corpus_files(df).collect()))
    assert got == [("o/r/a.py", "o", "r", "a.py", "py", "x"), ("o/r/s p/é.f.md", "o", "r", "s p/é.f.md", "md", "")]
    assert {(r.path, r.reason, r.error) for r in C.rejected_files(df).collect()} == {
        ("errors.txt", "short path", "short path"), ("o/r/c.py", "failed fetch", "404")}


def test_correlations_null_for_constant(spark):
    wide = spark.createDataFrame([("a", 1, 1, 1), ("b", 0, 0, 1), ("c", 1, 0, 1)],
                                 "path string, p0 int, p1 int, p2 int")
    got = {(r.name_a, r.name_b): r.corr for r in C.correlations(wide, ["x", "y", "z"]).collect()}
    assert abs(got[("x", "x")] - 1.0) < 1e-12
    assert got[("z", "z")] is None and got[("x", "z")] is None
    assert abs(got[("x", "y")] - 0.5) < 1e-9


def test_pair_lift_by_brute_force(spark):
    imports = spark.createDataFrame(
        [("a.ipynb", "numpy"), ("a.ipynb", "pandas"), ("a.ipynb", "numpy"),
         ("b.ipynb", "numpy"), ("b.ipynb", "pandas"), ("b.ipynb", "requests"),
         ("c.ipynb", "requests"), ("d.ipynb", "numpy"), ("e.ipynb", None),
         ("e.ipynb", "os")],
        "path string, library string")
    names = ["numpy", "pandas", "requests", "bs4"]
    wide = C.presence_wide(imports, "library", names)
    got = {(r.name_a, r.name_b): (r.notebooks, r.support, r.confidence, r.lift)
           for r in C.pair_lift(wide, names).collect()}

    held = {}
    for path, lib in imports.collect():
        held.setdefault(path, set()).add(lib)
    n = len(held)
    want = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            na = sum(a in s for s in held.values())
            nb = sum(b in s for s in held.values())
            both = sum(a in s and b in s for s in held.values())
            want[(a, b)] = (both, both / n, both / na if na else None,
                            both * n / (na * nb) if na and nb else None)
    assert got == want
    assert got[("numpy", "pandas")] == (2, 2 / 5, 2 / 3, 2 * 5 / (3 * 2))
    assert got[("numpy", "bs4")][3] is None
    assert C.pair_lift(wide, ["numpy"]).count() == 0
