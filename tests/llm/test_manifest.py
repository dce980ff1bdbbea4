"""Manifests against a plain computation of all trees, with single leaves, uneven runs and odd rows."""

from __future__ import annotations

import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree int, digest int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    values = [*row[:4], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each leaf the siblings left and right of it at each level."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            start = place // 3 * 3
            siblings[i].append((nodes[start:place], nodes[place + 1 : start + 3]))
            places[i] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(rows: list[tuple], altered) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        leaves = sorted((r[0], leaf(r, r[4]), leaf(r, altered(r))) for r in rows if r[1] == source)
        trees[source] = leaves, *climb([digest for _, digest, _ in leaves])
    root, tops = climb([trees[s][1] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        leaves, subroot, siblings = trees[source]
        for (doc_id, original, copy), own in zip(leaves, siblings):
            folded = copy
            for left, right in own + top:
                folded = digest(*left, folded, *right)
            proof = digest(*(d for left, right in own + top for d in left + right))
            out.append((doc_id, original, subroot, root, proof, folded, folded == root))
    return sorted(out)


# Made-up documents: one, two, three, four and 31 of a source, nulls, a repeated row and a long text.
ROWS = [(i, f"s{n}", "en", 5, f"a\n{i}") for n in (1, 2, 3, 4, 31) for i in range(n * 100, n * 100 + n)]
ROWS += [(1, None, None, None, None), (2, None, "dé", 0, ""), (3, "", "en", 1, "\n"), (3, "", "en", 1, "\n"), (4, "é", "en", 2, "ß\n" * 90_000)]


@pytest.mark.parametrize("levels", [1, 2, 8])
@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[6:10], []])
def test_proofs_equal_a_plain_computation(spark, monkeypatch, levels, rows):
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "PIECE", 3**levels)
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = m.prove(m.build_manifest(docs, copy=m.leaf_digest(text=text))).collect()
    altered = lambda r: r[4].replace("\n", "") if r[4] is not None and r[0] % 2 == 0 else r[4]
    assert sorted(map(tuple, got)) == (expected(rows, altered) if rows else [])


def test_a_selection_needs_few_nodes_and_gives_the_same_proofs(spark):
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in ROWS], SCHEMA)
    manifest = m.build_manifest(docs)
    every = {tuple(r) for r in m.prove(manifest).collect()}
    some = {tuple(r) for r in m.prove(manifest, manifest.leaves.filter("doc_id % 7 = 0")).collect()}
    assert some == {r for r in every if r[0] % 7 == 0} and some and all(r[-1] for r in every)
    assert list(m.missing(set(range(31)), 31)) == []
    assert list(m.missing({0, 1, 4}, 9)) == [(0, 2), (0, 3), (0, 5), (1, 2)]
