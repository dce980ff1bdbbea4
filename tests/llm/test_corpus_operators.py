"""Operators that compare texts or vectors with each other, against brute force, and the whole pipeline."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import neighbours
from eventide.llm.components import connected_components
from eventide.llm.tables import read, stored


def lowest_reachable(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components(spark):
    draw = random.Random(4)
    links = [(draw.randint(0, 150), draw.randint(0, 150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 260)] + [(300, i) for i in range(301, 360)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    real = [(a, b) for a, b in links if a != b]
    want = lowest_reachable({n for link in real for n in link}, real)
    assert got == want


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(8)
    points = np.repeat(draw.normal(size=(12, 16)), 60, axis=0) + 0.4 * draw.normal(size=(720, 16))
    points[100:140] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.search_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 720, 20))
    hits = 0
    for query, near in found.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        want = np.lexsort((np.arange(720), far))[:10].tolist()
        hits += len(set(near) & set(want))
        if 100 <= query < 140:
            assert near == want
    assert hits >= 0.95 * 10 * len(found)
    assert neighbours.search_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.search_neighbours(table.filter("vec_id < 3"), F.lit(True)).count() == 6


def test_pipeline_stages(spark, odd_dir):
    docs = read(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns
        after = docs.count()
        assert 0.8 * before < after <= before, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    kept = stored(spark.range(1_000).groupBy((F.col("id") % 7).alias("rest")).count())
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert kept.count() == 7
