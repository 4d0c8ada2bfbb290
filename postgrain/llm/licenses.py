"""Licences of files: from their own text, or from the nearest directory above them.

Every line of a file, and every run of neighbouring lines that a notice may be
wrapped over, is compared with licence templates by the cosine of sparse TF-IDF
vectors.  Licence texts are known by their headings and first sentences.  The rarity of a template's words is counted over the lines of all
files, so a line that only shares everyday words with a template has a low cosine.
Files that say nothing take the licence of the nearest directory above them that
has one: a directory's licence is that of its licence files (`LICENSE`, `COPYING`
and the like), and paths are joined directory by directory.

All templates together have a few hundred different words, which bounds what tasks hold.

Null and empty texts have no licence of their own.  Files without a path inherit
nothing.  Of equally similar templates, and of a directory's licences, the first
by name counts.  Repeated rows each have a row.  An empty table gives an empty
result.  Columns of the input named as those of the result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postgrain.llm.stage import staged
from postgrain.llm.wordscan import WordTable, text_slices

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_EDITIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
#: Name, version, its date, and what the headers call the work.
_GNU = {"GPL-2.0": ("General", "2", "June 1991", "program"), "GPL-3.0": ("General", "3", "29 June 2007", "program"),
        "LGPL-2.1": ("Lesser General", "2.1", "February 1999", "library"),
        "LGPL-3.0": ("Lesser General", "3", "29 June 2007", "library"),
        "AGPL-3.0": ("Affero General", "3", "19 November 2007", "program")}
#: The sentences by which files name their licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0",
                   "Apache License Version 2.0, January 2004"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
} | {
    f"CC-{short}-{version}": [
        f"Licensed under CC {short} {version}",
        f"This work is licensed under a Creative Commons {name} {version} {edition} License",
        f"Creative Commons {name} {version} {edition} Public License"]
    for short, name in _CREATIVE_COMMONS.items() for version, edition in _EDITIONS.items()
} | {
    license: [
        f"This work is licensed under the GNU {name} Public License, version {version}",
        f"GNU {name} Public License Version {version}, {date}",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version"]
    for license, (name, version, date, work) in _GNU.items()
}
for _name, _texts in TEMPLATES.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")
    if _name in _GNU:
        _texts += [f"SPDX-License-Identifier: {_name}-only", f"SPDX-License-Identifier: {_name}-or-later"]
#: Cosine from which a line names a licence.
MIN_COSINE = 0.8
#: Most lines that a notice is wrapped over, and lines compared at once.
WRAPPED, LINES = 8, 1 << 13
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


class Templates:
    """The templates' words (hashes, ascending) and, once rarities are known, their TF-IDF vectors."""

    def __init__(self, templates: dict[str, list[str]]):
        rows = sorted((name, text) for name, texts in templates.items() for text in texts)
        self.names = [name for name, _ in rows]
        table = WordTable(pa.array([text for _, text in rows]))
        self.words, number = np.unique(table.hash, return_inverse=True)
        self.has = np.zeros((len(self.words) + 1, len(rows)), dtype=bool)
        self.has[number, table.text] = True

    def weigh(self, counts: np.ndarray, lines: int) -> None:
        """Rarity of each word, the last for all others, and its share in the product with each template."""
        self.square = np.log((1 + lines) / (1 + np.append(counts, 0))) ** 2
        self.norms = np.maximum(np.sqrt((self.has * self.square[:, None]).sum(axis=0)), 1e-9)
        self.product = self.has * self.square[:, None] / self.norms


class Lines:
    """The lines of a slice of texts that have words: their `text`, and (line, word) once for each word a line has."""

    def __init__(self, texts: pa.Array, words: np.ndarray):
        table = WordTable(texts)
        number = np.cumsum(np.concatenate([[0], table.data == 10]))[table.start] + table.text
        new = np.append(True, number[1:] != number[:-1])[: len(number)]
        self.text, line = table.text[new], np.cumsum(new) - 1
        place = np.minimum(np.searchsorted(words, table.hash), len(words) - 1)
        known = words[place] == table.hash
        self.others = np.bincount(line[~known], minlength=len(self.text))
        pairs = np.unique(line[known] * len(words) + place[known])
        self.line, self.word = pairs // len(words), pairs % len(words)

    def named(self, known: Templates) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, template, cosine) of the lines, and of runs of up to `WRAPPED` lines, that are like a template."""
        for first in range(0, len(self.text), LINES):
            text, others = (c[first : first + LINES + WRAPPED - 1] for c in (self.text, self.others))
            mine = slice(*np.searchsorted(self.line, [first, first + len(text)]))
            line, word = self.line[mine] - first, self.word[mine]
            if not len(line):
                continue
            starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
            product = np.zeros((len(text) + WRAPPED, len(known.names)))
            product[line[starts]] = np.add.reduceat(known.product[word], starts, axis=0)
            # A run as like a template as wanted has the square of that share of the template's weight,
            # and its lines together have no less.
            sums = np.cumsum(np.vstack([np.zeros(len(known.names)), product]), axis=0)
            enough = (sums[WRAPPED:-1] - sums[: -WRAPPED - 1])[: len(text)] >= (MIN_COSINE**2 - 1e-6) * known.norms
            begin = np.flatnonzero(enough.any(axis=1))
            begin = begin[begin < LINES]
            has = np.zeros((len(text), len(known.square)), dtype=bool)
            has[line, word] = True
            run, more = np.zeros((len(begin), has.shape[1]), dtype=bool), np.zeros(len(begin))
            for step in range(WRAPPED):
                inside = begin + step < len(text)
                inside[inside] = text[begin[inside] + step] == text[begin[inside]]
                begin, run, more = begin[inside], run[inside] | has[begin[inside] + step], more[inside] + others[begin[inside] + step]
                norm = run @ known.square + more * known.square[-1]
                # Rounded, so that licences that are equally close are told apart by name alone.
                cosine = np.round((run @ known.product) / np.sqrt(np.maximum(norm, 1e-9))[:, None], 9)
                template = cosine.argmax(axis=1)
                cosine = cosine[np.arange(len(begin)), template]
                like = cosine >= MIN_COSINE
                yield text[begin[like]], template[like], cosine[like]


def own_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """`files` with own_license and cosine in place of text; both null without a line like a template."""
    known = Templates(templates or TEMPLATES)
    size = len(known.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                lines = Lines(texts, known.words)
                counts[:size] += np.bincount(lines.word, minlength=size)
                counts[size] += len(lines.text)
        yield pa.RecordBatch.from_pydict({"word": np.arange(size + 1), "n": counts})

    counts = np.zeros(size + 1, dtype=np.int64)
    for word, n in files.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    known.weigh(counts[:size], int(counts[size]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.zeros(batch.num_rows)
            license = np.full(batch.num_rows, len(known.names))
            for first, texts in text_slices(batch.column("text")):
                lines = Lines(texts, known.words)
                for text, template, cosine in lines.named(known):
                    for row, t, c in zip(first + text, template, cosine, strict=True):
                        if (-c, t) < (-best[row], license[row]):
                            best[row], license[row] = c, t
            found = license < len(known.names)
            names = pa.array([*known.names, None], pa.string()).take(pa.array(license))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, names, pa.array(best, mask=~found)],
                                             [*kept.schema.names, "own_license", "cosine"])

    files = files.drop("own_license", "cosine")
    schema = StructType([*files.drop("text").schema]).add("own_license", "string").add("cosine", "double")
    return files.mapInArrow(compare, schema)


def licensed_files(files: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """`files` (path, text, ...) with `license`, its `cosine` where the file names it itself, and
    `licensed_by`, the directory that it comes from otherwise."""
    own = staged(own_licenses(files.drop("license", "licensed_by"), templates).withColumn(
        "_directory", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)), "own-licenses")
    given = own.where(F.col("path").rlike(LICENSE_FILE) & F.col("own_license").isNotNull()).groupBy(
        F.col("_directory").alias("_above")).agg(F.min("own_license").alias("_given"))
    # Each directory is looked up once, however many files it has, by all directories above it.
    steps = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = own.where("own_license is null and path is not null").select("_directory").distinct()
    nearest = directories.select("_directory", F.explode(F.array_distinct(above)).alias("_above")).join(given, "_above").groupBy(
        "_directory").agg(F.max(F.struct(F.length("_above").alias("n"), "_above", "_given")).alias("_nearest"))
    inherits = F.col("own_license").isNull() & F.col("path").isNotNull()
    return own.join(nearest, "_directory", "left").select(
        *(c for c in own.columns if c not in ("_directory", "own_license", "cosine")),
        F.when(inherits, F.col("_nearest._given")).otherwise(F.col("own_license")).alias("license"), "cosine",
        F.when(inherits, F.col("_nearest._above")).alias("licensed_by"))
