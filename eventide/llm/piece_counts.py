"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie. Each node keeps a failure link and the number
of pieces that are finished when the link is taken, so a word is counted in
one pass over its bytes, however often the longest match has to fall back.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.tables import read, small_batches
from eventide.llm.word_cache import WordCache

END = 256  # stands after the last byte of a word
# How the vocabulary's file splits a text, after composing accents and lowering case.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def split_words(chunk: str) -> list[str]:
    """The words of a stretch without white space: endings such as 's, letters, single digits, and signs."""
    # Letter by letter, as a sigma keeps its form at the end of a word.
    return PARTS.findall("".join(map(str.lower, unicodedata.normalize("NFC", chunk))))


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file as byte sequences; a word-final piece ends with ``END``."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    table = byte_of_character()
    out = []
    for piece in pieces:
        stem = piece.removesuffix(word_end)
        if stem and all(c in table for c in stem):
            out.append((*map(table.get, stem), *([END] if stem != piece else [])))
    return out


class PieceCounter:
    """Counts the pieces of a word that greedy longest match gives.

    A word that the vocabulary cannot spell counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[tuple[int, ...]]):
        self.next: dict[tuple[int, int], int] = {}
        children: list[list[tuple[int, int]]] = [[]]
        final = {0: False}
        for piece in vocabulary:
            node = 0
            for symbol in piece:
                child = self.next.get((node, symbol))
                if child is None:
                    child = len(children)
                    self.next[node, symbol] = child
                    children[node].append((symbol, child))
                    children.append([])
                node = child
            final[node] = True
        self.link: list[int | None] = [None] * len(children)
        self.popped = [0] * len(children)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in children[node]:
                if final.get(child):
                    self.link[child], self.popped[child] = 0, 1
                else:
                    at, popped = self.link[node], self.popped[node]
                    while at is not None and (at, symbol) not in self.next:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at is not None:
                        self.link[child], self.popped[child] = self.next[at, symbol], popped
                queue.append(child)

    def count(self, word: bytes) -> int:
        node = total = 0
        for symbol in (*word, END):
            while (to := self.next.get((node, symbol))) is None:
                if self.link[node] is None:
                    return 1
                total += self.popped[node]
                node = self.link[node]
            node = to
        while node:
            if self.link[node] is None:
                return 1
            total += self.popped[node]
            node = self.link[node]
        return total

    def measure(self, chunk: str) -> tuple[int, int]:
        """Words and pieces of a stretch without white space."""
        words = split_words(chunk)
        return len(words), sum(self.count(w.encode("utf-8", "replace")) for w in words)


def count_pieces(docs: DataFrame, vocabulary: list[tuple[int, ...]]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every whole text; null and empty texts have none.

    The control characters 28 to 31 count as white space.
    ``vocabulary`` is a tokenizer's piece list, a few megabytes at most, and
    is sent to the executors once. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(PieceCounter(shared.value).measure, 2)
        for batch in small_batches(batches):
            sums = cache.sums(batch.column(1).to_pylist()).astype(np.int64)
            yield pa.record_batch(
                [batch.column(0), pa.array(sums[:, 0]), pa.array(sums[:, 1])], names=["doc_id", "n_words", "n_pieces"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts of all ``documents`` for the word-end vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_pieces(read(spark, folder, "documents"), read_vocabulary(path))
