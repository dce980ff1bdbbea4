"""Which licence each file of a tree is under.

A line of a file is compared with known licence notices by the cosine of
their TF-IDF word vectors. A file with a notice of its own has that licence.
Any other file inherits from the nearest folder above it that has a licence
file. Only built-in functions are used, and texts are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored

# Licence notices as authors write them into files, with their SPDX names.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This library is free software under the terms of the GNU Lesser General Public License, version 2.1"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def notice_words(text: str) -> list[str]:
    """Distinct lower-case words; a point inside a number belongs to it."""
    plain = "".join(c if c.isalnum() or c in "-." else " " for c in text.lower())
    return sorted({word.strip(".-") for word in plain.split()} - {""})


class NoticeMatcher:
    """Column expressions for the best notice in a text."""

    def __init__(self, notices: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.notices = [(name, notice_words(text)) for name, text in notices]
        spread = Counter(word for _, words in self.notices for word in words)
        self.idf = {w: math.log((1 + len(notices)) / n) for w, n in spread.items()}
        self.unknown = math.log(1 + len(notices))
        self.squares = F.create_map(*[F.lit(x) for w, v in sorted(self.idf.items()) for x in (w, v * v)])

    def norm(self, words: list[str]) -> float:
        return math.sqrt(sum(self.idf[w] ** 2 for w in words))

    def anchors(self) -> str:
        """A pattern that every line at or above the threshold matches.

        A notice's rarest words are taken until those left cannot reach the
        threshold alone.
        """
        found = set()
        for _, words in self.notices:
            rest = sorted(words, key=lambda w: (-self.idf[w], w))
            while self.norm(rest) >= self.threshold * self.norm(words):
                found.add(rest.pop(0))
        return r"(?i)\b(" + "|".join(w.replace(".", r"\.") for w in sorted(found)) + r")\b"

    def most_words(self) -> int:
        """No line with more distinct words can reach the threshold."""
        return max(int(len(w) + (self.norm(w) / self.threshold / self.unknown) ** 2) + 1 for _, w in self.notices)

    def line_match(self, words: Column) -> Column:
        """(score, licence) of the closest notice for an array of distinct words."""

        def total(found: Column) -> Column:
            add = lambda sum_, w: sum_ + F.coalesce(F.element_at(self.squares, w), F.lit(self.unknown**2))
            return F.aggregate(found, F.lit(0.0), add)

        length = F.sqrt(total(words))
        scores = [
            F.struct(
                (total(F.array_intersect(words, F.array(*map(F.lit, own)))) / length / self.norm(own)).alias("score"),
                F.lit(name).alias("licence"),
            )
            for name, own in self.notices
        ]
        return F.array_max(F.array(*scores))

    def best(self, text: Column) -> Column:
        """(score, licence) of the best line of a text, or null if none reaches the threshold."""
        lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(self.anchors()))
        clean = lambda line: F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}.\-]+|[.\-]+(?=\s|$)", " ")
        words = F.transform(lines, lambda line: F.array_distinct(F.split(F.trim(clean(line)), r"[.\-]* +[.\-]*")))
        short = F.filter(words, lambda w: F.size(w) <= self.most_words())
        match = F.array_max(F.transform(short, self.line_match))
        return F.when(match["score"] >= self.threshold, match)


def scan_licences(files: DataFrame, threshold: float = 0.7, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per file: ``file_id``, ``path``, ``licence``, ``score`` and ``origin``.

    ``files`` has ``file_id``, ``path`` (parts divided by ``/``) and ``text``.
    ``origin`` is the file's own path for a notice in the file, the folder for
    an inherited licence, and null, like the licence, if neither is found.
    Null texts hold no notice; a file without a path inherits nothing. Of
    several licence files in one folder the closest match counts, then the
    later name. Repeated rows give repeated results.
    """
    matcher = NoticeMatcher(notices, threshold)
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/")
    own = stored(
        files.select("file_id", "path", matcher.best(F.col("text")).alias("own")).withColumn(
            "folder", F.when(F.col("path").isNotNull(), folder)
        )
    )
    is_licence = F.element_at(parts, -1).rlike(LICENCE_FILE)
    licensed = own.filter(is_licence & F.col("own").isNotNull()).groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given"))
    levels = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(F.slice(levels, 1, n), "/"))
    folders = own.filter("own is null and folder is not null").select("folder").distinct()
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("found"))
    )
    joined = own.join(nearest, "folder", "left")
    given = F.coalesce("own", "found.given")
    return joined.select(
        "file_id", "path", given["licence"].alias("licence"), given["score"].alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("found.above")).alias("origin"),
    )
