"""Groups of nearly equal vectors, found by comparing tiles along principal axes.

Vectors are turned so that their first coordinates hold as much of their length
as possible. Vectors with a high cosine are close in each of these, so sorting
by the first few puts them into the same or neighbouring cells, and only tiles
of such cells are compared. A comparison adds up the products of leading
coordinates. What the others can still add is at most the product of the
lengths they leave, and the comparison stops where that is too little.

Equal vectors are compared once, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import read, stored
from eventide.operators.places import placed

TILE = 2048  # vectors that are compared together
CELL_AXES = 3  # axes that cells are cut along
STEP = 16  # coordinates that are added at a time
UNSURE = 1e-12  # sums this near the threshold are taken again from the given vectors


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, also where squares would be too large or too small for a number."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Directions, as columns, along which all vectors together are longest, the longest first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _unit(_matrix(batch.column(0), width))
            total += rows.T @ rows
        yield pa.record_batch([pa.array(range(width * width), pa.int64()), pa.array(total.ravel())], names=["cell", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(width * width)
    for cell, value in sums.collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have at least this cosine, as a table of true and false."""
    found = np.zeros((len(a), len(b)), bool)
    unit_a, unit_b = _unit(a), _unit(b)
    turned_a, turned_b = unit_a @ axes, unit_b @ axes
    rows, columns = np.arange(len(a)), np.arange(len(b))
    total = np.zeros(found.shape)
    for start in range(0, a.shape[1], STEP):
        total += turned_a[rows, start : start + STEP] @ turned_b[columns, start : start + STEP].T
        left_a = np.linalg.norm(turned_a[rows, start + STEP :], axis=1)
        left_b = np.linalg.norm(turned_b[columns, start + STEP :], axis=1)
        possible = total + left_a[:, None] * left_b >= cosine - UNSURE
        keep_a, keep_b = possible.any(axis=1), possible.any(axis=0)
        rows, columns, total = rows[keep_a], columns[keep_b], total[np.ix_(keep_a, keep_b)]
        if not len(rows):
            return found
    near = total >= cosine
    for i, j in zip(*np.nonzero(np.abs(total - cosine) <= UNSURE)):
        x, y = a[rows[i]], b[columns[j]]
        near[i, j] = x @ y / (math.sqrt(x @ x) * math.sqrt(y @ y)) >= cosine
    found[np.ix_(rows, columns)] = near
    return found


def _groups(links: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns that hang together by ``links``."""
    fresh_rows, fresh_columns = links.any(axis=1), links.any(axis=0)
    for first in np.nonzero(fresh_rows)[0]:
        if fresh_rows[first]:
            rows, columns, new = [], [], np.array([first])
            while len(new):
                fresh_rows[new] = False
                rows.append(new)
                reached = np.nonzero(links[new].any(axis=0) & fresh_columns)[0]
                fresh_columns[reached] = False
                columns.append(reached)
                new = np.nonzero(links[:, reached].any(axis=1) & fresh_rows)[0]
            yield np.concatenate(rows), np.concatenate(columns)


def _compare_tiles(axes: np.ndarray, cosine: float):
    def compare(pair: pa.Table) -> pa.Table:
        """For each vector with links in this pair of tiles, their number and the smallest id in its group."""
        ids, weights = pair.column("vec_id").to_numpy(), pair.column("copies").to_numpy()
        vectors = _matrix(pair.column("vector"), len(axes))
        first = pair.column("tile").to_numpy() == pair.column("a")[0].as_py()
        same = bool(first.all())
        a = np.nonzero(first)[0]
        b = a if same else np.nonzero(~first)[0]
        links = linked(vectors[a], vectors[b], axes, cosine)
        if same:
            np.fill_diagonal(links, False)
        counts = np.zeros(len(ids), np.int64)
        counts[a] = links @ weights[b]
        if same:
            np.fill_diagonal(links, links.any(axis=1))
        else:
            counts[b] = weights[a] @ links
        low = ids.copy()
        for rows, columns in _groups(links):
            members = np.concatenate([a[rows], b[columns]])
            low[members] = ids[members].min()
        some = counts > 0
        return pa.table({"vec_id": ids[some], "n": counts[some], "low": low[some]})

    return compare


def _tile_pairs(tiles: DataFrame) -> DataFrame:
    """Tiles of one label with vectors in equal or neighbouring cells, as ``a`` and ``b``, ``a`` at most ``b``."""
    cells = tiles.select("label", "cell", "tile").distinct()
    near = cells.select("label", F.col("tile").alias("a"), "cell")
    for axis in range(CELL_AXES):
        parts = [F.col("cell")[i] for i in range(CELL_AXES)]
        moved = [F.array(*parts[:axis], parts[axis] + step, *parts[axis + 1 :]) for step in (-1, 0, 1)]
        near = near.withColumn("cell", F.explode(F.array(*moved)))
    return near.join(cells.withColumnRenamed("tile", "b"), ["label", "cell"]).filter("a <= b").select("label", "a", "b").distinct()


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Each vector's number of links and its group, where links join vectors of one label with at least this cosine.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A group is what
    links connect; ``component_id`` is its smallest ``vec_id``, and only that
    vector is ``kept``. Vectors without a label, and those that are null, zero
    or hold a null or non-finite number, have no links. Of vectors with
    different lengths, the shorter counts as if it ended in zeros. Rows with
    one id are vectors of their own.
    """
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall("embedding", _is_finite)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(
        rows.filter("usable").groupBy("label", F.col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(distinct, width)
    side = math.sqrt(2 - 2 * cosine) + 1e-9

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_unit(_matrix(batch.column("vector"), width)) @ axes[:, :CELL_AXES] / side).astype(int)
            padded = np.pad(cells, [(0, 0), (0, CELL_AXES - cells.shape[1])])
            yield pa.record_batch([*batch.columns, pa.array(padded.tolist(), pa.list_(pa.int32()))], names=[*batch.schema.names, "cell"])

    located = distinct.mapInArrow(locate, f"{distinct._jdf.schema().toDDL()}, cell array<int>")
    ordered = placed(located, within=["label"], by=["cell", "vec_id"], keep=stored)
    tiles = stored(ordered.withColumn("tile", F.expr(f"place div {TILE}")))
    pairs = stored(_tile_pairs(tiles))
    either = pairs.withColumn("tile", F.explode(F.array_distinct(F.array("a", "b"))))
    found = stored(
        tiles.select("label", "tile", "vec_id", "copies", "vector").join(either, ["label", "tile"])
        .groupBy("label", "a", "b").applyInArrow(_compare_tiles(axes, cosine), "vec_id long, n long, low long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    alike = distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    linked_ones = alike.filter("n is not null or copies > 1").select(
        "label", F.col("vector").alias("embedding"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"), F.lit(True).alias("usable"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked_ones, ["usable", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal ``embeddings`` with the same label."""
    return near_vectors(read(spark, folder, "embeddings"))
