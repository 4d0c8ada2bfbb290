import math
import random
import re

import pytest

from postgrain.llm import licenses

PROSE = "the work of a version is under this general rule\nfree and public use of the source\n"


def test_own_and_inherited_licenses(spark):
    # Made up for the test: a source tree with licences at several depths.
    files = [
        ("a/LICENSE", "Released under the MIT License.\n" + PROSE, "MIT", None),
        ("a/x.py", PROSE, "MIT", "a"),
        ("a/b/c/deep.py", PROSE, "MIT", "a"),
        ("a/b2/COPYING.txt", PROSE + "this work is licensed under the GNU general public license, version 3!", "GPL-3.0", None),
        ("a/b2/c/y.py", None, "GPL-3.0", "a/b2"),
        ("a/b2/c/z.py", "# Licensed under the Apache License, Version 2.0", "Apache-2.0", None),
        ("ab/other.py", "", None, None),
        ("top.py", PROSE, None, None),
        (None, PROSE, None, None),
        ("a/x.py", PROSE, "MIT", "a"),
    ] + [(f"d{i}/f.py", PROSE * 3, None, None) for i in range(60)]
    df = spark.createDataFrame([(p, t, i) for i, (p, t, _, _) in enumerate(files)], "path string, text string, cosine int")
    got = licenses.licensed_files(df.withColumnRenamed("cosine", "n").selectExpr("*", "'x' as license")).collect()
    assert len(got) == len(files)
    for r in got:
        assert (r.license, r.licensed_by) == files[r.n][2:], files[r.n]
        assert (r.cosine is not None) == (r.license is not None and r.licensed_by is None)


def test_root_license_covers_all(spark):
    df = spark.createDataFrame([("LICENSE", "Released under the MIT License"), ("q/w/e.c", "x y z"), ("r.c", "x")] +
                               [("s.c", "some words here")] * 20, "path string, text string")
    assert {(r.license, r.licensed_by) for r in licenses.licensed_files(df).collect()} == {("MIT", None), ("MIT", "")}


def test_no_files(spark):
    assert licenses.licensed_files(spark.createDataFrame([], "path string, text string")).count() == 0


def test_notices_wrapped_over_lines_and_restrictive_licenses(spark):
    gnu = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{}}"""
    files = [
        ("p/LICENSE", "Released under the MIT License.", "MIT"),
        ("p/a.txt", PROSE + "Licensed under CC BY-NC 4.0.\n" + PROSE, "CC-BY-NC-4.0"),
        ("p/b.txt", "Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("p/c.txt", "This work is licensed under a Creative Commons\nAttribution-NonCommercial-ShareAlike 3.0\nUnported License.",
         "CC-BY-NC-SA-3.0"),
        ("p/d.c", gnu.format(2), "GPL-2.0"),
        ("p/e.c", PROSE + gnu.format(3), "GPL-3.0"),
        ("p/f.c", gnu.format(3).replace("General", "Affero General"), "AGPL-3.0"),
        ("p/g.c", "// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("q/COPYING", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n" + PROSE, "GPL-3.0"),
        ("r/COPYING", "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software", "MIT"),
        ("s/a.c", "This program is free software\n" + PROSE, None),
    ] + [(f"d{i}/f.py", PROSE * 3 + "1 2 3 4 0", None) for i in range(100)]
    df = spark.createDataFrame([(p, t) for p, t, _ in files], "path string, text string")
    got = {r.path: r.license for r in licenses.licensed_files(df).collect()}
    assert got == {p: license for p, _, license in files}


def _closest(texts, templates):
    """(licence, cosine) of each text, by comparing every run of lines with every template."""
    documents = [[words for line in t.split("\n") if (words := re.findall("[a-z]+", line))] for t in texts]
    lines = [set(words) for lines in documents for words in lines]
    named = [(name, set(text.split())) for name, group in sorted(templates.items()) for text in sorted(group)]
    known = set().union(*(words for _, words in named))
    square = {w: math.log((1 + len(lines)) / (1 + sum(w in line for line in lines))) ** 2 for w in known}
    for document in documents:
        best = (0, None)
        for first in range(len(document)):
            for last in range(first + 1, min(first + licenses.WRAPPED, len(document)) + 1):
                run = [w for words in document[first:last] for w in words]
                own = set(run) & known
                norm = sum(square[w] for w in own) + sum(w not in known for w in run) * math.log(1 + len(lines)) ** 2
                for name, words in named:
                    product = sum(square[w] for w in own & words)
                    cosine = round(product / math.sqrt(norm * sum(square[w] for w in words)), 9) if product else 0
                    if cosine > best[0] or cosine == best[0] > 0 and name < best[1]:
                        best = (cosine, name)
        yield best[::-1] if best[0] >= licenses.MIN_COSINE else (None, None)


def test_own_licenses_equal_brute_force(spark):
    rng = random.Random(3)
    templates = {"A": ["use copy sell freely"], "B": ["share alike with notice kept", "share alike"], "C": ["no use without notice"]}
    words = sorted({w for group in templates.values() for text in group for w in text.split()})
    texts = []
    for _ in range(300):
        text = [rng.choice(words + ["other", "more"]) for _ in range(rng.randint(0, 12))]
        text += rng.choice(rng.choice(list(templates.values()))).split() * rng.randint(0, 1)
        texts.append("".join(w + rng.choice("  \n") for w in text))
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = [(r.own_license, r.cosine) for r in licenses.own_licenses(df, templates).orderBy("n").collect()]
    want = list(_closest(texts, templates))
    assert len({name for name, _ in want}) == 4
    assert [cosine for _, cosine in got] == pytest.approx([cosine for _, cosine in want])
    assert [name for name, _ in got] == [name for name, _ in want]
