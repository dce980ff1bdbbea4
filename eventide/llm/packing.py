"""Packing tokenized documents into as few fixed-length sequences as possible.

How many pieces there are of each length is all that the plan needs, and
there are at most as many lengths as a sequence has tokens. So the plan is
made once from those counts, in the same time for any number of documents,
and Spark then deals the pieces to their places.

The plan follows linear grouping: long pieces are sorted, cut into groups of
equal size and rounded up to the longest of their group. The few sizes left
are packed by a linear program over configurations. Then the actual pieces
take the places, and short ones fill the gaps, each the tightest that fits.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.piece_counts import byte_of_character
from eventide.llm.tables import read, small_batches, stored

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A stretch of white space too long for the faster encoder. Each stretch is tried once, from its start.
LONG_GAP = re.compile(r"(?<!\s)\s{1000}")


class ByteTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, for a byte-level tokenizer file.

    Texts that hold the name of a special token or very long white space go
    to the full tokenizer; for all others a faster encoder gives the same ids.
    """

    def __init__(self, definition: str):
        model, table = json.loads(definition), byte_of_character()
        self.special = [token["content"] for token in model["added_tokens"]]
        ranks = {
            bytes(map(table.get, piece)): number
            for piece, number in model["model"]["vocab"].items()
            if piece not in self.special
        }
        self.plain = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_str(definition)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special) or LONG_GAP.search(text):
            ids = self.full.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        return self.plain.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def cut_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: its ids and then ``end_id``, cut to ``capacity`` from the end.

    A null text is an empty one. ``ids_crc32`` is taken over the ids as
    unsigned little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokenizer.encode(text or "") + end
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(ends):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


@dataclass
class Run:
    """``count`` sequences that hold pieces of the same lengths."""

    count: int
    lengths: tuple[int, ...]


def fullest(sizes: list[int], values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size is taken in the configuration of the highest total value that fits."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    widths, worth = np.array(sizes)[order], values[order]
    for room in range(1, capacity + 1):
        fits = np.searchsorted(widths, room, side="right")
        best[room], choice[room] = best[room - 1], -1
        if fits:
            totals = best[room - widths[:fits]] + worth[:fits]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], choice[room] = totals[top], order[top]
    taken, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            taken[choice[room]] += 1
            room -= sizes[choice[room]]
    return taken


def configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[int, np.ndarray]]:
    """Configurations and how often to use each, by column generation; the rounding leaves a few pieces over."""
    basis = np.diag([float(capacity // s) for s in sizes])
    need = np.array(counts, dtype=float)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = fullest(sizes, np.maximum(prices, 0), capacity)
        if column @ prices <= 1 + 1e-7:
            break
        use, change = np.linalg.solve(basis, need), np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = column
    use = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    return [(int(n), basis[:, i].astype(int)) for i, n in enumerate(use) if n > 0]


def plan_runs(counts: dict[int, int], capacity: int, groups: int = 16, short: int | None = None) -> list[Run]:
    """Runs of equal sequences that hold ``counts[length]`` pieces of each length."""
    short = capacity // 3 if short is None else short
    long = sorted(((n, c) for n, c in counts.items() if n > short and c), reverse=True)
    total, runs = sum(c for _, c in long), []
    queues: dict[int, list[list[int]]] = {}
    if total:
        each, seen = max(1, -(-total // groups)), 0
        for length, count in long:
            while count:
                group, room = seen // each, each - seen % each
                take = min(count, room)
                queues.setdefault(group, []).append([length, take])
                seen, count = seen + take, count - take
        keys = sorted(queues)
        sizes = [queues[k][0][0] for k in keys]
        for repeat, column in configurations(sizes, [sum(c for _, c in queues[k]) for k in keys], capacity):
            places = [k for k, times in zip(keys, column) for _ in range(times)]
            while repeat and places:
                # Short of pieces, a place stays empty; the gap is filled below.
                heads = [next((part for part in queues[k] if part[1]), None) for k in places]
                shared = Counter(id(h) for h in heads if h)
                held = [h for h in heads if h]
                if not held:
                    break
                count = min(repeat, *(h[1] // shared[id(h)] for h in held)) or 1
                lengths = []
                for key in places:
                    head = next((part for part in queues[key] if part[1] >= count), None)
                    if head:
                        head[1] -= count
                        lengths.append(head[0])
                runs.append(Run(count, tuple(lengths)))
                repeat -= count
                for key in set(places):
                    queues[key] = [part for part in queues[key] if part[1]]
    left = Counter({n: c for n, c in counts.items() if n <= short and c})
    for parts in queues.values():
        for length, count in parts:
            left[length] += count
    return best_fit(runs, left, capacity)


def best_fit(runs: list[Run], left: Counter, capacity: int) -> list[Run]:
    """Add the pieces in ``left``, the longest first, each where it leaves the smallest gap."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_room[capacity - sum(run.lengths)].append(run)
    rooms = sorted(by_room)

    def add(run: Run) -> None:
        room = capacity - sum(run.lengths)
        if not by_room[room] and (at := bisect_left(rooms, room)) <= len(rooms) and rooms[at : at + 1] != [room]:
            insort(rooms, room)
        by_room[room].append(run)

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                run, room = Run(count, ()), capacity
            else:
                room = rooms[at]
                run = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            fit = min(room // length, count)
            used = min(run.count, count // fit)
            if run.lengths and used < run.count:
                add(Run(run.count - used, run.lengths))
            add(Run(used, run.lengths + (length,) * fit))
            count -= used * fit
    return [run for room in rooms for run in by_room[room]]


def places(runs: list[Run]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset): where the pieces of a length go, by their rank."""
    out, ranks, sequence = [], Counter(), 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            out.append((length, ranks[length], ranks[length] + run.count - 1, sequence, offset))
            ranks[length] += run.count
            offset += length
        sequence += run.count
    return out


def pack_pieces(pieces: DataFrame, capacity: int, chunks: int = 256) -> DataFrame:
    """Give each row of ``pieces`` (``doc_id``, ``piece``, ``length``, ...) a ``sequence_id`` and an ``offset``.

    ``pieces`` must be a stored table, as it is read twice. Pieces that fill
    a sequence alone get negative numbers. The others are ranked within their
    length, in ``chunks`` parts, so no length has to meet in one task.
    """
    full = pieces.filter(F.col("length") >= capacity)
    alone = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    chunk = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks)).alias("chunk")
    others = pieces.filter(F.col("length") < capacity).select("*", chunk)
    sizes = stored(others.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        places(plan_runs(counts, capacity)), "length long, low long, high long, first long, offset long"
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("chunk")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("doc_id", "piece"))
    ranked = others.withColumn("row", within).join(
        sizes.select("length", "chunk", before.alias("before")), ["length", "chunk"]
    )
    ranked = ranked.withColumn("rank", F.col("before") + F.col("row") - 1)
    placed = ranked.join(F.broadcast(plan), "length").filter("rank between low and high")
    placed = placed.withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("low"))
    return placed.select(*pieces.columns, "sequence_id", "offset").unionByName(alone)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """Cut the documents into pieces of at most ``capacity`` tokens and pack them.

    ``definition`` is the content of the tokenizer file. Every document gives
    at least one piece; repeated rows are packed as often as they occur.
    """
    return pack_pieces(stored(cut_pieces(docs, definition, capacity)), capacity)


def byte_tokenizer_definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), byte_tokenizer_definition())
