"""A Merkle manifest of documents, and a proof for each that it belongs there.

Each document is a leaf, a digest of its fields. The leaves of a source, by
``doc_id``, form one tree, in which up to three neighbours have one parent. The
roots of these trees, by source, form the top tree, and its root stands for
the whole dataset. To check a document, one needs only its siblings on the way
up: if they and the document at hand give the same root, it is unchanged.

Proofs are made for many documents together. A task with some leaves of a tree
works out which digests it lacks to climb from all of them to the root, gets
each of these once, computes the nodes that its leaves share once, and then
lists every leaf's own siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.operators.places import placed

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN = 3  # neighbours with one parent
LEVELS = 6  # a task joins RUN ** LEVELS leaves
PIECE = RUN**LEVELS
TOP = "/"  # the tree of all sources; theirs are called "-" (no source) and "=" with the source's name

NODE_SCHEMA = "tree string, level int, place long, places long, digest string"
PROOF_SCHEMA = "leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields; ``changed`` gives other values than the columns' own."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _join(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _run(place: int, places: int) -> range:
    """Places of the nodes that have the same parent as ``place``."""
    start = place - place % RUN
    return range(start, min(start + RUN, places))


def missing(leaves: set[int], places: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with ``leaves``, give the root of ``places`` leaves."""
    level = 0
    while places > 1:
        parents = {place // RUN for place in leaves}
        for parent in sorted(parents):
            yield from ((level, place) for place in _run(parent * RUN, places) if place not in leaves)
        leaves, places, level = parents, -(-places // RUN), level + 1


class Climb:
    """The way from some leaves to the root, with the digests of ``missing`` nodes by (level, place)."""

    def __init__(self, leaves: dict[int, str], places: int, fetched: dict[tuple[int, int], str]):
        self.nodes, self.places = dict(fetched), [places]
        self.nodes |= {(0, place): digest for place, digest in leaves.items()}
        derived, level = set(leaves), 0
        while places > 1:
            derived = {place // RUN for place in derived}
            for parent in derived:
                self.nodes[level + 1, parent] = _join([self.nodes[level, p] for p in _run(parent * RUN, places)])
            places, level = -(-places // RUN), level + 1
            self.places.append(places)
        self.root = self.nodes[level, 0]
        self.above: dict[tuple[int, int], str] = {}

    def siblings(self, place: int, level: int = 0) -> str:
        """The siblings from this level up, one after the other; leaves share what lies above them."""
        if self.places[level] == 1:
            return ""
        if (level, place) not in self.above:
            own = "".join(self.nodes[level, p] for p in _run(place, self.places[level]) if p != place)
            self.above[level, place] = own + self.siblings(place // RUN, level + 1)
        return self.above[level, place]

    def folded(self, place: int, digest: str) -> str:
        """The root that follows if the leaf at ``place`` has this digest."""
        for level, places in enumerate(self.places[:-1]):
            digest = _join([digest if p == place else self.nodes[level, p] for p in _run(place, places)])
            place //= RUN
        return digest


def _grow(level: int):
    """Parents, their parents and so on, up to ``LEVELS`` levels above a piece of one level of a tree."""

    def grow(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("place")
        tree, place, places = (piece.column(c)[0].as_py() for c in ("tree", "place", "places"))
        digests, rows = piece.column("digest").to_pylist(), []
        for above in range(level + 1, level + LEVELS + 1):
            if places > 1:
                digests = [_join(digests[i : i + RUN]) for i in range(0, len(digests), RUN)]
                place, places = place // RUN, -(-places // RUN)
                rows += [(tree, above, place + i, places, digest) for i, digest in enumerate(digests)]
        return _table(rows, NODE_SCHEMA)

    return grow


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _trees(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, place, places, digest)."""
    nodes = level_nodes = stored(leaves.select("tree", F.lit(0).alias("level"), "place", "places", "digest"))
    level = 0
    while not level_nodes.filter("places > 1").isEmpty():
        piece = F.expr(f"place div {PIECE}").alias("piece")
        grown = stored(level_nodes.filter("places > 1").groupBy("tree", piece).applyInArrow(_grow(level), NODE_SCHEMA))
        level += LEVELS
        nodes, level_nodes = nodes.unionByName(grown), grown.filter(F.col("level") == level)
    return nodes


@dataclass(frozen=True)
class Manifest:
    """All nodes of all trees, the place of each source's root in the top tree, and the root (null without documents).

    ``leaves`` has the ``doc_id``, ``tree`` and ``place`` of each document,
    its ``digest``, and ``copy``, the digest to be checked.
    """

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame
    root: str | None


def build_manifest(docs: DataFrame, copy: Column | None = None) -> Manifest:
    """The manifest of ``docs``.

    ``copy`` is the digest of each document as it came in at another place,
    to be checked against the manifest; by default the document's own. Nulls
    in any field count as values of their own, and a null source comes first.
    Rows with equal ids are leaves of their own, ordered by digest. Columns
    other than ``FIELDS`` have no part in this.
    """
    digest = leaf_digest()
    tree = F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("="), "source"))
    rows = docs.select("doc_id", tree.alias("tree"), digest.alias("digest"), (digest if copy is None else copy).alias("copy"))
    leaves = stored(placed(rows, within=["tree"], by=["doc_id", "digest"], keep=stored))
    nodes = _trees(leaves)
    subroots = nodes.filter("places = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest")
    sources = stored(placed(subroots, within=["tree"], by=["source"], keep=stored))
    top = _trees(sources)
    root = top.filter("places = 1").first()
    return Manifest(leaves, nodes.unionByName(top), sources, root and root["digest"])


WANTED_SCHEMA = "tree string, piece long, within string, level int, node long, rank long, ranks long"


def _wanted(piece: pa.Table) -> pa.Table:
    """The nodes that the leaves of a piece lack in their own tree."""
    tree, number, places = (piece.column(c)[0].as_py() for c in ("tree", "piece", "places"))
    lacking = missing(set(piece.column("place").to_pylist()), places)
    return _table([(tree, number, tree, level, node, None, None) for level, node in lacking], WANTED_SCHEMA)


def _wanted_at_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that a source's root lacks in the top tree, and that root itself."""
    for batch in batches:
        rows = [
            (tree, piece, TOP, level, node, rank, ranks)
            for tree, piece, rank, ranks in zip(*(c.to_pylist() for c in batch.columns))
            for level, node in [(0, rank), *missing({rank}, ranks)]
        ]
        yield from _table(rows, WANTED_SCHEMA).to_batches()


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    own, top, rank, ranks = {}, {}, 0, 1
    columns = ("within", "level", "node", "digest", "rank", "ranks")
    for within, level, node, digest, *place in zip(*(fetched.column(c).to_pylist() for c in columns)):
        if within == TOP:
            top[level, node] = digest
            rank, ranks = place
        else:
            own[level, node] = digest
    places, digests = leaves.column("place").to_pylist(), leaves.column("digest").to_pylist()
    tree = Climb(dict(zip(places, digests)), leaves.column("places")[0].as_py(), own)
    above = Climb({rank: tree.root}, ranks, top)
    rows = []
    for place, digest, copy in zip(places, digests, leaves.column("copy").to_pylist()):
        proof = _join([tree.siblings(place), above.siblings(rank)])
        folded = above.root if copy == digest else above.folded(rank, tree.folded(place, copy))
        rows.append((digest, tree.root, proof, folded))
    return _table(rows, PROOF_SCHEMA).add_column(0, "doc_id", leaves.column("doc_id"))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Check each document's ``copy`` with its own siblings, for all leaves or a selection of them.

    ``proof_sha256`` is the digest of the siblings, from the leaf up and from
    left to right, and ``folded_root`` the root that follows from the copy and
    these siblings. The copy is ``verified`` if that is the manifest's root.
    """
    leaves = (manifest.leaves if leaves is None else leaves).withColumn("piece", F.expr(f"place div {PIECE}"))
    ranks = manifest.sources.select(F.col("source").alias("tree"), F.col("place").alias("rank"), F.col("places").alias("ranks"))
    pieces = leaves.select("tree", "piece").distinct().join(ranks, "tree").select("tree", "piece", "rank", "ranks")
    wanted = (
        leaves.select("tree", "piece", "place", "places").groupBy("tree", "piece").applyInArrow(_wanted, WANTED_SCHEMA)
        .unionByName(pieces.mapInArrow(_wanted_at_top, WANTED_SCHEMA))
    )
    nodes = manifest.nodes.select(F.col("tree").alias("within"), "level", F.col("place").alias("node"), "digest")
    fetched = wanted.join(nodes, ["within", "level", "node"])
    kind = leaves.schema["doc_id"].dataType.simpleString()
    proofs = leaves.groupBy("tree", "piece").cogroup(fetched.groupBy("tree", "piece")).applyInArrow(_prove, f"doc_id {kind}, {PROOF_SCHEMA}")
    root = F.lit(manifest.root).cast("string")
    return proofs.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
