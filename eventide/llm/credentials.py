"""Secrets in text: credential formats, and values in a credential context that are hard to guess.

Three fixed formats are always reported (``assign``, ``access``, ``hex``).
Other values that follow a credential word are judged by how many guesses an
attacker who knows common words, dates, repeats and keyboard walks would
need: the cheapest way to cut the value into such parts sets its cost, and
only costly values are reported (``guess``). Placeholders such as
``changeme`` stay, and so does prose such as "the token is available": the
words of the corpus itself are ranked among the common ones.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read, small_batches

KINDS = ["assign", "access", "hex", "guess"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?<![a-z0-9])(?:pass(?:word|wd|phrase|code)|pwd|credentials?|login|secret|token|api[_-]?key)"""
    r"""["']?(?:\x20?(?:=>|[:=])|\x20is)\x20*["']?([^\s"'<>]+)""",
    re.I | re.A,
)
CONTEXT_WORDS = ("passw", "passphrase", "passcode", "pwd", "credential", "login", "secret", "token", "api")

# Words and passwords that people use most, the most common first.
COMMON_WORDS = """
123456 password 12345678 qwerty 123456789 12345 1234 111111 dragon 123123 baseball abc123 football monkey
letmein shadow master 666666 mustang michael 654321 superman batman trustno1 hunter ranger buster soccer
hockey george andrew charlie thomas jordan killer welcome ginger summer winter spring autumn secret changeme
default example admin administrator root user login guest test testing demo sample hello iloveyou princess
sunshine freedom whatever computer internet access service server database system network private public
token value string null none true false your here this that with from love angel family money magic flower
cookie orange purple yellow silver golden tiger eagle falcon diamond crystal soleil bonjour motdepasse
passwort hallo geheim schatz contrasena hola amor secreto cambiar placeholder redacted hidden xxxxxx
""".split()

CLOSING = ".,;:!?)]}"
LONGEST_WORD = 30

KEY_ROWS = ["`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./"]
LOOKALIKES = str.maketrans("@4301!$57", "aaeolisst")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
YEAR = re.compile(r"(?:19|20)\d\d")


def _steps() -> set[tuple[str, str]]:
    """Pairs of characters that follow each other on the keyboard, the alphabet or the digits."""
    lines = [*KEY_ROWS, "abcdefghijklmnopqrstuvwxyz", "0123456789"]
    lines += ["".join(col) for col in zip(*(row[1:] if row[0] == "`" else row for row in KEY_ROWS))]
    pairs = {(a, b) for line in lines for a, b in zip(line, line[1:])}
    return pairs | {(b, a) for a, b in pairs}


STEPS = _steps()


class GuessCost:
    """Base-10 logarithm of the guesses that the cheapest segmentation of a value needs."""

    def __init__(self, ranked_words: list[str] = COMMON_WORDS):
        self.rank = {w.lower(): i + 1 for i, w in reversed(list(enumerate(ranked_words)))}
        self.longest = max(map(len, self.rank), default=0)
        self.heads = {word[:3] for word in self.rank}

    @staticmethod
    def _character(c: str) -> float:
        if c.isdigit():
            return 1.0
        if "a" <= c.lower() <= "z":
            return math.log10(26)
        return math.log10(33) if c.isascii() else 2.0

    def _words(self, value: str, spellings: list[tuple[str, float]], start: int) -> Iterator[tuple[int, float]]:
        for text, extra in spellings:
            if text[start : start + 3] in self.heads:
                for end in range(start + 3, min(len(value), start + self.longest) + 1):
                    if rank := self.rank.get(text[start:end]):
                        piece = value[start:end]
                        case = 0.0 if piece == piece.lower() else 0.3 if piece in (piece.upper(), piece.capitalize()) else 1.0
                        yield end, math.log10(rank + 1) + case + extra

    def __call__(self, value: str, limit: float = math.inf) -> float:
        """The cost of the whole value, or ``limit`` as soon as it is known to be at least that.

        Repeats and keyboard walks of any length are single parts. Where each
        ends is found beforehand, so time grows with the length of the value.
        """
        n, low = len(value), _lower(value)
        walks = _run_ends(n, lambda i: (low[i], low[i + 1]) in STEPS, 1)
        repeats = {unit: _run_ends(n, lambda i: value[i] == value[i + unit], unit) for unit in range(1, 5)}
        spellings = [(low, 0.0), (low.translate(LOOKALIKES), 0.5)]
        best = [0.0] + [math.inf] * n
        reached = 0  # no place beyond this one has a cost yet
        for start in range(n):
            if best[start] >= limit:
                if start >= reached:
                    return limit
                continue
            parts = [(start + 1, self._character(value[start])), *self._words(value, spellings, start)]
            if match := DATE.match(value, start):
                parts.append((match.end(), math.log10(365 * 130)))
            if match := YEAR.match(value, start):
                parts.append((match.end(), math.log10(130)))
            parts += [(end, math.log10(47 * (end - start))) for end in _some_ends(start + 3, walks[start] + 1, 1)]
            for unit, ends in repeats.items():
                once = sum(map(self._character, value[start : start + unit]))
                parts += [(end, once + math.log10((end - start) // unit)) for end in _some_ends(start + 2 * unit, ends[start] + unit, unit)]
            for end, cost in parts:
                if best[start] + cost < best[end]:
                    best[end] = best[start] + cost
                    if best[end] < limit:
                        reached = max(reached, end)
        return min(best[n], limit)


def _lower(text: str) -> str:
    """Lower case, letter by letter, so that places stay the same."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _run_ends(n: int, goes_on: Callable[[int], bool], step: int) -> list[int]:
    """For each place, the first from there on where ``goes_on`` fails."""
    ends = list(range(n))
    for i in range(n - step - 1, -1, -1):
        if goes_on(i):
            ends[i] = ends[i + 1]
    return ends


def _some_ends(first: int, last: int, step: int) -> list[int]:
    """The first few ends of a run, and the last one."""
    if last < first:
        return []
    last -= (last - first) % step
    return [*range(first, min(last, first + 16 * step), step), last]


def find_secrets(text: str | None, cost: GuessCost, least_cost: float = 9.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``KINDS``.

    A value that goes on after the end of a fixed format is reported too, so
    that no part of it is left.
    """
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(word in low for word in CONTEXT_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        formats = sorted((start, end) for _, start, end in found)
        longest = max((end - start for start, end in formats), default=0)
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(CLOSING)
            start, end = m.start(1), m.start(1) + len(value)
            near = formats[bisect_left(formats, (start - longest,)) : bisect_left(formats, (end,))]
            if any(a <= start and end <= b for a, b in near) or len(value) < 6:
                continue
            if any(start < b for _, b in near) or cost(value, least_cost) >= least_cost:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def common_words(docs: DataFrame, most: int = 50_000) -> list[str]:
    """The words that people use most and the ``most`` most frequent ones of all texts, ranked together.

    Only words of letters count, and only outside of credentials: a password
    that many copies of a text repeat stays hard to guess.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2_000):
            counts = Counter()
            for text in batch.column(0).to_pylist():
                low = (text or "").lower()
                if any(word in low for word in CONTEXT_WORDS):
                    low = CONTEXT.sub(" ", low)
                counts.update(low.split())
            words = Counter()
            for chunk, n in counts.items():
                word = chunk.strip(CLOSING + "([{\"'")
                if word.isalpha() and 3 <= len(word) <= LONGEST_WORD:
                    words[word] += n
            yield pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ranked = [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(most).collect()]
    return list(dict.fromkeys(word for pair in zip_longest(COMMON_WORDS, ranked) for word in pair if word))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str | None:
    """The text with every span, overlapping ones together, replaced by ``mark``."""
    if not spans:
        return text
    out, at, until = [], 0, -1
    for _, start, end in spans:
        if start >= until:
            out += [text[at:start], mark]
        until = max(until, end)
        at = until
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, ranked_words: list[str] | None = None, least_cost: float = 9.0) -> DataFrame:
    """One row per document with its ``spans``: an array of (kind, start, end).

    Guessers know ``ranked_words``, the most common first; by default those of
    ``common_words``. Null and empty texts have no spans. Repeated rows give
    repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs) if ranked_words is None else ranked_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = GuessCost(shared.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_batches(batches):
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text, cost, least_cost)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, ranked_words: list[str] | None = None, least_cost: float = 9.0) -> DataFrame:
    """The documents with their secrets masked, and ``n_chars`` set to the new length where there is one."""
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs) if ranked_words is None else ranked_words)
    names = docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = GuessCost(shared.value)
        for batch in small_batches(batches):
            columns = dict(zip(names, batch.columns))
            texts = [redact(t, find_secrets(t, cost, least_cost)) for t in columns["text"].to_pylist()]
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            if "n_chars" in columns:
                kind = batch.schema.field("n_chars").type
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], kind)
            yield pa.record_batch(list(columns.values()), names=names)

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all ``documents``: counts by kind, and spans as ``kind:start:end`` joined by commas."""
    def text_of(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return scan_secrets(read(spark, folder, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(text_of(base), 256).alias("base_sha256"),
        text_of(F.col("spans")).alias("spans"),
        count("guess").alias("n_guess"),
    )
