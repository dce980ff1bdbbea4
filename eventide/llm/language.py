"""Language identification by cross-parsing.

A text is cut into the fewest phrases that each occur in a reference text of
a language. In its own language a text needs few, long phrases. The number
of phrases, times the bits that name a place in the reference, per letter of
text, estimates the cross-entropy, and the language with the least wins.
Phrases end with their word, so that each distinct word is parsed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read, small_batches
from eventide.llm.word_cache import WordCache

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"


def held_out(key: Column) -> Column:
    """The third of the rows that no model learns from."""
    return F.crc32(key.cast("string")) % 3 == 1


class SuffixAutomaton:
    """Accepts exactly the substrings of a reference text; the last state, without steps, is for unseen symbols."""

    def __init__(self, text: str):
        steps: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in text:
            new = len(steps)
            steps.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and symbol not in steps[at]:
                steps[at][symbol] = new
                at = link[at]
            if at >= 0:
                to = steps[at][symbol]
                if length[at] + 1 == length[to]:
                    link[new] = to
                else:
                    copy = len(steps)
                    steps.append(dict(steps[to]))
                    link.append(link[to])
                    length.append(length[at] + 1)
                    while at >= 0 and steps[at].get(symbol) == to:
                        steps[at][symbol] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        self.steps = [*steps, {}]

    def phrases(self, text: str) -> int:
        """How many longest matches, one after the other, cover ``text``; an unseen symbol is one of its own."""
        steps, count, state = self.steps, 0, -1
        for symbol in text:
            state = steps[state].get(symbol)
            if state is None:
                count += 1
                state = steps[0].get(symbol, -1)
        return count


class CrossParser:
    """Letters of a stretch without white space, and its phrases in each language."""

    def __init__(self, references: dict[str, str]):
        self.names = sorted(references)
        self.automata = [SuffixAutomaton(references[name]) for name in self.names]
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        if (counts := self.known.get(word)) is None:
            if len(self.known) > 200_000:
                self.known.clear()
            padded = f" {word} "
            counts = self.known[word] = [len(padded), *(a.phrases(padded) for a in self.automata)]
        return counts

    def measure(self, chunk: str) -> list[int]:
        words = LETTERS.findall(chunk.lower())
        if len(words) == 1:
            return self.word(words[0])
        return [sum(column) for column in zip(*map(self.word, words))] or [0] * (1 + len(self.names))


def reference_texts(
    docs: DataFrame, texts_per_language: int = 256, letters_per_language: int = 60_000
) -> dict[str, str]:
    """A bounded sample of the labelled texts for each language, as lower-case words.

    Each language gives at most one text for each of ``texts_per_language``
    hash buckets of the document id, and ``letters_per_language`` characters
    in all, the longest texts cut. Rows without text or language are left out.
    """
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    order = F.xxhash64(F.col("doc_id"))
    picked = known.groupBy("lang", F.pmod(order, F.lit(texts_per_language)).alias("bucket")).agg(F.min(order).alias("o"))
    chosen = [row["o"] for row in picked.select("o").collect()]
    longest = max(1, 8 * letters_per_language // texts_per_language)
    rows = (
        known.filter(order.isin(chosen))
        .select("lang", F.substring("text", 1, longest).alias("text"), order.alias("o"))
        .distinct()
        .collect()
    )
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["o"])):
        words = " ".join(LETTERS.findall(row["text"].lower()))
        texts[row["lang"]] = (texts.get(row["lang"], " ") + words + " ")[:letters_per_language]
    return {lang: text for lang, text in texts.items() if text.strip()}


def identify_language(docs: DataFrame, references: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every whole text.

    ``score`` is the winner's lead over the second language as a share of the
    second's phrase cost; ties go to the first language by name. A text that
    is null or has no letter, or any text if there are no references, is
    ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(shared.value)
        names = parser.names
        bits = np.array([math.log2(len(shared.value[name]) + 1) for name in names])
        cache = WordCache(parser.measure, 1 + len(names))
        for batch in small_batches(batches):
            sums = cache.sums(batch.column(1).to_pylist())
            languages, scores = [UNKNOWN] * len(sums), np.zeros(len(sums))
            for i, (letters, *phrases) in enumerate(sums):
                if letters and names:
                    costs = bits * phrases / letters
                    best = int(costs.argmin())
                    second = min(np.delete(costs, best), default=costs[best] * 2)
                    languages[i], scores[i] = names[best], 1 - costs[best] / second
            yield pa.record_batch(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from the rows that are not held out."""
    docs = read(spark, folder, "documents")
    references = reference_texts(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_language(docs, references)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
