"""Benchmark items that leaked into training documents.

The items form a small inverted index with BM25 weights. Every passage of
every document is a query against it. Block-max WAND skips items, and whole
blocks of them, that cannot reach the score threshold, so all items above it
are found while few are scored. A hit counts only if the passage also holds
the item's question and its answer, of which a few words may have been changed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read, small_batches, stored
from eventide.llm.word_cache import WordCache

SIGNS = re.compile(r"[\W_]+")
SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
SHINGLE = 5


def normal(chunk: str) -> str:
    """A white-space separated word in lower case without signs; may be empty."""
    low = chunk.lower()
    return low if low.isalnum() else SIGNS.sub("", low)


def words_of(text: str | None) -> list[str]:
    return [w for w in map(normal, (text or "").split()) if w]


def question_and_answer(text: str | None) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence has none."""
    sentences = [s for s in SENTENCE.split(text or "") if words_of(s)]
    return (" ".join(sentences[:-1]), sentences[-1]) if len(sentences) > 1 else (text or "", "")


def shingles(words: list[int]) -> set[tuple[int, ...]]:
    """Runs of ``SHINGLE`` words; a shorter sequence is one run of its own."""
    if not words:
        return set()
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def fewest_edits(words: list[int], passage: list[int]) -> int:
    """Words to change, add or remove to turn ``words`` into some stretch of ``passage``.

    Myers' bit-parallel edit distance: one bit per word, one step per word of the passage.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(words):
        places[word] |= 1 << i
    full, last = (1 << len(words)) - 1, 1 << len(words) >> 1
    up, down, edits = full, 0, len(words)
    fewest = edits
    for word in passage:
        same = places.get(word, 0)
        steady = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(steady | more) & full, more & steady
        fewest = min(fewest, edits)
    return fewest


class Part:
    """An item's question or answer."""

    def __init__(self, words: list[int]):
        self.words, self.runs = words, shingles(words)

    def overlap(self, passage: list[int], runs: dict[int, set[tuple[int, ...]]]) -> float:
        """The share of the part that a passage holds.

        Counted in runs, which may stand apart or in another order, or in
        words of one stretch, where a changed word costs no more than itself;
        the higher share counts.
        """
        if not self.words:
            return 1.0
        kept = sum(run in runs[len(run)] for run in self.runs) / len(self.runs)
        return kept if kept == 1 else max(kept, 1 - fewest_edits(self.words, passage) / len(self.words))

    def least(self, overlap: float) -> float:
        """The share wanted of this part: one word of three or more may always differ."""
        return min(overlap, 1 - 1 / len(self.words)) - 1e-9 if len(self.words) > 2 else overlap


@dataclass
class Item:
    """A benchmark item. One of fewer than ``SHINGLE`` words is all question, and must be found word for word."""

    number: int
    question: Part
    answer: Part
    length: int

    def found(self, shares: list[float], overlap: float) -> bool:
        if self.length < SHINGLE:
            return min(shares) == 1
        return all(share >= part.least(overlap) for share, part in zip(shares, (self.question, self.answer)))


@dataclass(frozen=True)
class Spread:
    """What a search needs to know of all items: their number, lengths, and how many hold each term."""

    items: int
    mean_length: float
    longest: int
    holders: dict[str, int]

    @staticmethod
    def of(rows: list[tuple[int, str, str]]) -> Spread:
        words = [words_of(question) + words_of(answer) for _, question, answer in rows]
        filled = [w for w in words if w]
        lengths = [*map(len, filled)]
        return Spread(len(filled), sum(lengths) / max(1, len(filled)), max(lengths, default=0), Counter(term for w in filled for term in set(w)))


class Postings:
    """Items that hold a term, with their weights, and the highest weight of each block of items."""

    def __init__(self, items: list[int], weights: list[float], block: int):
        self.items, self.weights, self.block = items, weights, block
        self.tops = [max(weights[i : i + block]) for i in range(0, len(weights), block)]
        self.top = max(self.tops)
        self.at = 0

    def item(self) -> float:
        return self.items[self.at] if self.at < len(self.items) else math.inf

    def seek(self, item: int) -> None:
        self.at = bisect_left(self.items, item, self.at)

    def block_of(self, item: int) -> tuple[float, float]:
        """Highest weight in the block where ``item`` would be, and the last item of that block."""
        at = bisect_left(self.items, item, self.at)
        if at == len(self.items):
            return 0.0, math.inf
        number = at // self.block
        return self.tops[number], self.items[min(len(self.items), (number + 1) * self.block) - 1]


class ItemIndex:
    """BM25 over benchmark items; an item's own text as query scores 1.

    ``rows`` may be some of the items that ``spread`` describes.
    """

    def __init__(
        self, rows: list[tuple[int, str, str]], spread: Spread | None = None, block: int = 8, k1: float = 1.2, b: float = 0.75
    ):
        spread = spread or Spread.of(rows)
        self.terms: dict[str, int] = {}
        self.items: list[Item] = []
        counts = []
        for number, question, answer in sorted(rows):
            parts = [[self.terms.setdefault(w, len(self.terms) + 1) for w in words_of(p)] for p in (question, answer)]
            if 0 < sum(map(len, parts)) < SHINGLE:
                parts = [parts[0] + parts[1], []]
            if any(parts):
                self.items.append(Item(number, *map(Part, parts), sum(map(len, parts))))
                counts.append(Counter(parts[0] + parts[1]))
        holders = {self.terms[word]: n for word, n in spread.holders.items() if word in self.terms}
        found: dict[int, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for place, (item, count) in enumerate(zip(self.items, counts)):
            weights = {
                term: math.log(1 + (spread.items - holders[term] + 0.5) / (holders[term] + 0.5))
                * n * (k1 + 1) / (n + k1 * (1 - b + b * item.length / spread.mean_length))
                for term, n in count.items()
            }
            whole = sum(weights.values())
            for term, weight in weights.items():
                found[term][0].append(place)
                found[term][1].append(weight / whole)
        self.postings = {term: Postings(*lists, block) for term, lists in found.items()}
        # Highest weight of each term in each of up to 32 coarse blocks of items.
        self.tops = np.zeros((len(self.terms) + 1, 32))
        for term, postings in self.postings.items():
            for place, weight in zip(postings.items, postings.weights):
                coarse = place * 32 // len(self.items)
                self.tops[term, coarse] = max(self.tops[term, coarse], weight)
        self.top = self.tops.max(axis=1)
        self.longest = spread.longest

    def reachable(self, passages: np.ndarray, threshold: float) -> np.ndarray:
        """Which passages (rows of term numbers, 0 for none) could reach the threshold in some block of items."""
        passages = np.sort(passages, axis=1)
        passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = 0
        open_rows = np.flatnonzero(self.top[passages].sum(axis=1) >= threshold)
        return np.array([row for row in open_rows if self.tops[passages[row]].sum(axis=0).max() >= threshold], dtype=np.int64)

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """Every (place of item, score) that reaches ``threshold``, by block-max WAND."""
        lists = [self.postings[t] for t in terms if t in self.postings]
        for postings in lists:
            postings.at = 0
        out = []
        while True:
            lists = sorted((p for p in lists if p.at < len(p.items)), key=Postings.item)
            bound, pivot = 0.0, None
            for i, postings in enumerate(lists):
                bound += postings.top
                if bound >= threshold:
                    pivot = i
                    break
            if pivot is None:
                return out
            item = lists[pivot].item()
            while pivot + 1 < len(lists) and lists[pivot + 1].item() == item:
                pivot += 1
            blocks = [p.block_of(item) for p in lists[: pivot + 1]]
            if sum(top for top, _ in blocks) < threshold:
                # No item up to the end of the nearest block, or before the next list begins, can reach it.
                to = min(last for _, last in blocks) + 1
                if pivot + 1 < len(lists):
                    to = min(to, lists[pivot + 1].item())
                to = max(to, item + 1)
            elif lists[0].item() == item:
                score = sum(p.weights[p.at] for p in lists[: pivot + 1])
                if score >= threshold:
                    out.append((item, score))
                to = item + 1
            else:
                to = item
            for postings in lists[: pivot + 1]:
                if to == math.inf:
                    postings.at = len(postings.items)
                else:
                    postings.seek(to)


@dataclass(frozen=True)
class Match:
    item_id: int
    passage: int
    score: float
    question_overlap: float
    answer_overlap: float


class LeakFinder:
    """Finds the items of an index in texts.

    Passages are twice as long as the longest item and overlap by half, so
    that every place an item can stand in lies whole in one of them.
    """

    def __init__(
        self, rows: list[tuple[int, str, str]], threshold: float = 0.7, overlap: float = 0.8, spread: Spread | None = None
    ):
        self.index, self.threshold, self.overlap = ItemIndex(rows, spread), threshold - 1e-9, overlap
        terms = self.index.terms

        def measure(chunk: str) -> tuple[int]:
            word = normal(chunk)
            return (terms.get(word, 0) if word else -1,)

        self.cache = WordCache(measure, 1)

    def find(self, texts: list[str | None]) -> list[list[Match]]:
        """For each text its matches, one per item, the passage with the best overlaps."""
        if not self.index.longest:
            return [[] for _ in texts]
        return [hits for i in range(0, len(texts), 256) for hits in self.find_some(texts[i : i + 256])]

    def find_some(self, texts: list[str | None]) -> list[list[Match]]:
        values, ends = self.cache.rows(texts)
        terms = values[:, 0].astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(terms >= 0)])[ends]
        terms = terms[terms >= 0]
        step, begins = self.index.longest, np.concatenate([[0], ends[:-1]])
        number = np.maximum(1, -(-(ends - begins - step) // step))
        text = np.repeat(np.arange(len(texts)), number)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * step
        places = (begins[text] + start)[:, None] + np.arange(2 * step)
        passages = np.where(places < ends[text][:, None], np.append(terms, 0)[np.minimum(places, len(terms))], 0)
        best: list[dict[int, Match]] = [{} for _ in texts]
        for row in self.index.reachable(passages, self.threshold):
            passage = passages[row].tolist()
            hits = self.index.search(set(passage), self.threshold)
            if hits:
                self.verify(passage, int(start[row]), hits, best[text[row]])
        return [[found[item] for item in sorted(found)] for found in best]

    def verify(self, passage: list[int], start: int, hits: list[tuple[int, float]], best: dict[int, Match]) -> None:
        runs = {n: {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} for n in range(1, SHINGLE + 1)}
        for place, score in hits:
            item = self.index.items[place]
            shares = [part.overlap(passage, runs) for part in (item.question, item.answer)]
            match = Match(item.number, start, score, *shares)
            if item.found(shares, self.overlap):
                known = best.get(item.number)
                quality = lambda m: (m.question_overlap + m.answer_overlap, m.score, -m.passage)
                if known is None or quality(match) > quality(known):
                    best[item.number] = match


def item_blocks(items: DataFrame, max_items: int = 20_000) -> Iterator[tuple[list[tuple[int, str, str]], Spread]]:
    """The items as (id, question, answer), in blocks small enough to send to every executor.

    ``items`` has ``item_id`` and either ``question`` and ``answer`` or only
    ``text``. Items without an id or without words are left out. With each
    block comes what BM25 must know of all items, for the block's own terms,
    so that scores do not depend on the number of blocks.
    """
    columns = ["question", "answer"] if {"question", "answer"} <= set(items.columns) else ["text"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, *texts = (column.to_pylist() for column in batch.columns)
            parts = [question_and_answer(t) for t in texts[0]] if len(texts) == 1 else [(q or "", a or "") for q, a in zip(*texts)]
            words = [words_of(question) + words_of(answer) for question, answer in parts]
            rows = [(i, *p, len(w), sorted(set(w))) for i, p, w in zip(ids, parts, words) if w]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string())]
            columns_ = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns_, kinds)], names=["item_id", "question", "answer", "length", "terms"])

    schema = "item_id long, question string, answer string, length long, terms array<string>"
    known = stored(items.filter("item_id is not null").select(F.col("item_id").cast("long"), *columns).mapInArrow(split, schema))
    total, mean, longest = known.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    blocks = max(1, math.ceil(total / max_items))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    terms = known.select(block.alias("block"), F.explode("terms").alias("term"))
    holders = stored(terms.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))) if total else None
    for number in range(blocks if total else 0):
        rows = [tuple(r) for r in known.filter(block == number).select("item_id", "question", "answer").collect()]
        own = holders.filter(F.array_contains("blocks", F.lit(number).cast("long"))).select("term", "n")
        yield rows, Spread(total, mean, longest, dict(own.collect()))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``passage`` is the number of the word where the passage begins, ``score``
    the BM25 score as a share of the item's own. Documents without a leak,
    with null or with empty text give no row. Repeated rows give repeated
    results.
    """
    names = ["doc_id", "item_id", "passage", "score", "question_overlap", "answer_overlap"]
    schema = "doc_id long, item_id long, passage long, score double, question_overlap double, answer_overlap double"
    context, found = docs.sparkSession.sparkContext, docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        shared = context.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, spread = shared.value
            finder = LeakFinder(items, threshold, overlap, spread)
            kinds = [pa.int64()] * 3 + [pa.float64()] * 3
            for batch in small_batches(batches):
                matches = finder.find(batch.column(1).to_pylist())
                rows = [
                    (doc, m.item_id, m.passage, m.score, m.question_overlap, m.answer_overlap)
                    for doc, hits in zip(batch.column(0).to_pylist(), matches)
                    for m in hits
                ]
                columns = zip(*rows) if rows else [[]] * 6
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item is found, unchanged."""
    place, context = docs.columns.index("text"), docs.sparkSession.sparkContext
    for block in item_blocks(items):
        shared = context.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, spread = shared.value
            finder = LeakFinder(items, threshold, overlap, spread)
            for batch in small_batches(batches):
                matches = finder.find(batch.column(place).to_pylist())
                yield batch.filter(pa.array([not hits for hits in matches], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in all ``documents``."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
