"""Approximate nearest neighbours over a neighbour graph built by NN-descent.

Random-projection trees put near vectors into small leaves, which gives a
first graph. NN-descent then improves it: around every vector, its neighbours
and those that have it as neighbour are compared with each other, as they are
often near. A search starts from the graph around the query and walks to
nearer vectors until none of the nearest has unseen neighbours. Equal vectors
are one node of the graph, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read, stored


class ProjectionTree:
    """Splits space by planes halfway between random pairs of sample vectors."""

    def __init__(self, sample: np.ndarray, leaf: int, seed: int):
        self.planes: list[tuple[np.ndarray, float, int, int]] = []
        self.leaves, self.leaf, self.draw = 0, leaf, np.random.default_rng(seed)
        self.root = self.split(sample)

    def split(self, rows: np.ndarray) -> int:
        """The number of the plane that splits ``rows``; leaves are numbered -1, -2, ..."""
        if len(rows) > self.leaf:
            a, b = rows[self.draw.choice(len(rows), 2, replace=False)]
            normal = a - b
            side = rows @ normal
            middle = float(np.median(side))
            upper = side > middle
            if upper.any() and not upper.all():
                number = len(self.planes)
                self.planes.append((normal, middle, 0, 0))
                self.planes[number] = (normal, middle, self.split(rows[~upper]), self.split(rows[upper]))
                return number
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(rows), np.int64), [(self.root, np.arange(len(rows)))]
        while todo:
            node, places = todo.pop()
            if node < 0:
                out[places] = node
            elif len(places):
                normal, middle, low, high = self.planes[node]
                upper = rows[places] @ normal > middle
                todo += [(low, places[~upper]), (high, places[upper])]
        return out


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def squared(rows: np.ndarray) -> np.ndarray:
    """Squared distances between all rows, for each block of a stack of them."""
    lengths = (rows * rows).sum(axis=-1)
    return np.maximum(lengths[..., :, None] + lengths[..., None, :] - 2 * rows @ np.swapaxes(rows, -1, -2), 0)


def edges(nodes: np.ndarray, others: np.ndarray, far: np.ndarray) -> pa.Table:
    return pa.table({"node": pa.array(nodes, pa.int64()), "other": pa.array(others, pa.int64()), "far": pa.array(far.astype(np.float64))})


EDGE = "node long, other long, far double"


def nearest(found: DataFrame, count: int, by: str = "node") -> DataFrame:
    """The ``count`` nearest ``other`` of each ``by``, each once."""
    order = Window.partitionBy(by).orderBy("far", "other")
    single = found.groupBy("node", "other").agg(F.min("far").alias("far"))
    return single.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count).drop("place")


def leaf_graph(vectors: DataFrame, degree: int, trees: int, leaf: int, max_sample: int) -> DataFrame:
    """The nearest vectors of each one among those that share a leaf with it in some tree."""
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(max_sample).select("vector").toArrow()
    if total < 2:
        return vectors.sparkSession.createDataFrame([], EDGE)
    points = matrix(sample.column(0))
    forest = [ProjectionTree(points, max(8, leaf * len(points) // total), seed) for seed in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1))
            for number, tree in enumerate(shared.value):
                leaves = pa.array(tree.leaves_of(rows) * trees - number)
                yield pa.record_batch([*batch.columns, leaves], names=["node", "vector", "leaf"])

    placed = stored(vectors.mapInArrow(place, "node long, vector array<float>, leaf long"))
    # A crowded leaf is dealt into blocks; the descent finds what they part.
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (4 * leaf)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")

    def compare(table: pa.Table) -> pa.Table:
        nodes, far = table.column("node").to_numpy(), squared(matrix(table.column("vector")))
        np.fill_diagonal(far, np.inf)
        keep = min(degree, len(nodes) - 1)
        best = np.argpartition(far, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(nodes), 0), int)
        return edges(np.repeat(nodes, keep), nodes[best].ravel(), np.take_along_axis(far, best, 1).ravel())

    grouped = placed.join(blocks, "leaf").select("node", "vector", "leaf", block).groupBy("leaf", "block")
    return nearest(grouped.applyInArrow(compare, EDGE), degree)


def around(graph: DataFrame, degree: int) -> DataFrame:
    """Neighbours of each node in both directions, at most ``degree`` that point to it."""
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "far")
    return graph.select("node", "other").unionByName(nearest(back, degree).select("node", "other")).distinct()


def descend(vectors: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """One round of NN-descent: compare the neighbours of each node with each other."""
    reach = graph.groupBy("node").agg(F.max("far").alias("reach"))
    known = vectors.join(reach, "node").select(F.col("node").alias("other"), "vector", "reach")
    near = around(graph, degree).join(known, "other").groupBy("node").agg(F.collect_list(F.struct("other", "reach", "vector")).alias("near"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                lists = whole.column(0).slice(start, 500)
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                other, reach, vector = lists.flatten().flatten()
                rows, columns = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes])
                values = matrix(vector)
                block = np.zeros((len(sizes), sizes.max(), values.shape[1]), np.float32)
                block[rows, columns] = values
                names, limits = np.full(block.shape[:2], -1), np.full(block.shape[:2], -1.0)
                names[rows, columns] = other.to_numpy()
                limits[rows, columns] = reach.to_numpy()
                far = squared(block)
                useful = (far < limits[:, :, None]) & (limits[:, None, :] >= 0)
                useful &= ~np.eye(far.shape[1], dtype=bool)
                g, i, j = np.nonzero(useful)
                yield from edges(names[g, i], names[g, j], far[g, i, j]).to_batches()

    found = near.select("near").mapInArrow(compare, EDGE)
    return nearest(found.unionByName(graph), degree)


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance in double precision."""
    square = lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    return F.sqrt(F.aggregate(F.zip_with(a, b, square), F.lit(0.0), lambda total, x: total + x))


def greedy_search(queries: DataFrame, vectors: DataFrame, links: DataFrame, width: int) -> DataFrame:
    """(query, node, far): the ``width`` nearest nodes that a walk from each query's own node finds.

    Each round opens every node among the nearest that is not open yet, until
    all are. ``queries`` has ``query`` (a node) and ``target`` (its vector).
    """
    seen = queries.select("query", F.col("query").alias("node"), F.lit(0.0).alias("far"), F.lit(False).alias("open"))
    order = Window.partitionBy("query").orderBy("far", "node")
    targets = vectors.select("node", "vector")
    while True:
        fresh = seen.filter("not open").select("query", "node").join(links, "node")
        fresh = fresh.select("query", F.col("other").alias("node")).distinct().join(seen, ["query", "node"], "left_anti")
        fresh = fresh.join(targets, "node").join(queries, "query")
        fresh = fresh.select("query", "node", distance(F.col("vector"), F.col("target")).alias("far"), F.lit(False).alias("open"))
        seen = seen.withColumn("open", F.lit(True)).unionByName(fresh)
        seen = stored(seen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= width).drop("place"))
        if not seen.filter("not open").limit(1).count():
            return seen.select("query", "node", "far")


def search_neighbours(
    vectors: DataFrame, queries: Column, count: int = 10, degree: int = 24, trees: int = 4, leaf: int = 250,
    rounds: int = 3, width: int = 160, max_sample: int = 20_000,
) -> DataFrame:
    """The ``count`` nearest other vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows
    ask. ``score`` is the Euclidean distance; ties go to the smaller
    ``vec_id``. Rows without id, and vectors that are null or zero or hold
    null or non-finite numbers, take no part, nor do those of another length
    than most. At most ``max_sample`` vectors shape the trees.
    """
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", value).filter(F.col("vec_id").isNotNull() & sound)
    size = rows.select(F.mode(F.size(value))).first()[0] or 0
    rows = rows.filter(F.size(value) == size)

    # Of equal vectors, only the first few can be among the nearest of anything.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    firsts = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count + 1)
    firsts = stored(firsts.withColumn("node", F.min("vec_id").over(Window.partitionBy("embedding"))))
    nodes = firsts.filter("place = 1").select("node", F.col("embedding").cast("array<float>").alias("vector"))
    exact = firsts.filter("place = 1").select("node", F.col("embedding").alias("vector"))

    graph = stored(leaf_graph(nodes, degree, trees, leaf, max_sample))
    for _ in range(rounds):
        graph = stored(descend(nodes, graph, degree))
    links = stored(around(graph, degree))

    asked = rows.filter(queries).join(exact.withColumnRenamed("vector", "embedding"), "embedding").select("vec_id", "node", "embedding")
    asked = stored(asked)
    starts = asked.select(F.col("node").alias("query"), F.col("embedding").alias("target")).dropDuplicates(["query"])
    found = greedy_search(starts, exact, links, width)
    near = found.join(firsts.select("node", "vec_id"), "node").select("query", "far", F.col("vec_id"))
    best = Window.partitionBy("query").orderBy("far", "vec_id")
    near = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= count + 1).drop("place")
    pairs = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(near, "query").filter("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("far", "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", F.col("far").alias("score")).filter(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one of ``embeddings``."""
    return search_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
