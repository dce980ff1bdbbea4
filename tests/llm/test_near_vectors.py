"""Groups of nearly equal vectors against all pairs, over several tiles and with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventide.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, label int, tile int, vector string"


def expected(rows: list[tuple], cosine: float) -> list[tuple]:
    def fit(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    links = {i: {i} for i in range(len(rows))}
    vectors = [np.array(r[1], "f4").astype(float) if fit(r[1]) and r[2] is not None else None for r in rows]
    for i, x in enumerate(vectors):
        for j, y in enumerate(vectors[:i]):
            if x is not None and y is not None and rows[i][2] == rows[j][2]:
                n = min(len(x), len(y))
                if x[:n] @ y[:n] / (np.linalg.norm(x) * np.linalg.norm(y)) >= cosine:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i, row in enumerate(rows):
        group, new = set(), {i}
        while new:
            group |= new
            new = set().union(*(links[k] for k in new)) - group
        low = min(rows[k][0] for k in group)
        out.append((row[0], len(links[i]) - 1, low, low == row[0]))
    return sorted(out)


@pytest.mark.parametrize("tile", [7, 2048])
@pytest.mark.parametrize("width", [2, 40])
def test_groups_equal_all_pairs(spark, monkeypatch, tile, width):
    monkeypatch.setattr(nv, "TILE", tile)
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(12, width))
    spread = draw.uniform(0.05, 0.4, size=(150, 1))
    vectors = centres[draw.integers(0, 12, 150)] + spread * draw.normal(size=(150, width))
    rows = [(int(i), v.tolist(), int(i) % 2) for i, v in zip(draw.permutation(150), vectors)]
    # Made-up odd rows: copies under other ids and labels, a repeated row, scaled and short vectors, unusable ones.
    same = rows[0][1]
    rows += [(200 + i, same, rows[0][2]) for i in range(5)] + [(199, same, None), (198, same, 5), rows[1], rows[1]]
    rows += [(300, [1e-30 * x for x in same], rows[0][2]), (301, [1e30 * x for x in same], rows[0][2]), (302, [1.0], 1), (303, [2.0], 1)]
    bad = [None, [], [0.0] * width, [math.nan] * width, [math.inf] + [1.0] * (width - 1), [None] + [1.0] * (width - 1)]
    rows += [(400 + i, v, 0) for i, v in enumerate(bad * 2)]
    got = nv.near_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect())) == expected(rows, 0.93)


def test_an_empty_table_and_one_without_usable_vectors(spark):
    assert nv.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    lone = spark.createDataFrame([(5, None, 1, 1, "x")], SCHEMA)
    assert [tuple(r) for r in nv.near_vectors(lone).collect()] == [(5, 0, 5, True)]
