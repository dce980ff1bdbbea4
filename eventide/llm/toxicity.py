"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small machines for threats, addressed targets, negation and reported speech
are composed into one. It walks each clause that holds an offence or a
threat and weighs it by its context: insults aimed at someone count more,
denied or quoted ones less. Which words offend, and how the clause weights
of a text become a probability, is learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.language import held_out
from eventide.llm.tables import read, small_batches, stored
from eventide.llm.word_cache import WordCache

OTHER, OFFENCE, THREAT, TARGET, OBJECT, NEGATION, REPORT = CLASSES = range(7)

# Words of the five classes in English, French, German and Spanish. A star stands for any ending.
WORD_CLASSES = {
    THREAT: """
        kill* murder* hurt* destroy* burn* punish* beat* smash* shoot* stab* strangl* crush* attack*
        tuer* tue tues tuons frapp* détrui* brûl* étrangl* écras* égorg*
        töte* tötet umbring* schlag* schläg* zerstör* verbrenn* verprüg* erschieß* erwürg*
        matar* mato mataré golpe* destru* quemar* quemaré estrangul* aplast*""",
    TARGET: """
        you your yours yourself u ya he she they him her his them their theirs
        tu toi ton ta tes vous votre vos ils elles leur leurs du dir dein* euer eure* ihr ihnen ihre*
        ti tú usted* vosotr* vuestr* ellos ellas""",
    # Pronouns that can stand before the verb whose object they are.
    OBJECT: "te dich euch os",
    NEGATION: """
        not no never nobody none cannot without isn't aren't wasn't weren't don't doesn't didn't won't can't couldn't
        wouldn't shouldn't pas jamais sans aucun* ni nicht nie niemals kein* ohne weder nunca jamás sin ningun* tampoco""",
    REPORT: """
        said say says saying told tells quot* call* claim* report* wrote writes written according alleg*
        dit disait disent écrit écrivait selon affirm* raconte* sagt* schrieb* behaupt* zitier* laut berichte*
        dijo dice dicen escribió según afirm* cuenta*""",
}
CLAUSE_ENDS = tuple(".,;:!?|")
SIGNS = ".,;:!?|*&%$#\"'()[]"
THREAT_WEIGHT = 3.0

Arcs = dict[tuple[str, int], tuple[str, float]]

# Each machine maps (state, word class) to (next state, factor on the word's weight).
# Where no arc is given, the state stays and the factor is 1.
AT_SOMEONE = (TARGET, OBJECT)
WEIGHTY = (OFFENCE, THREAT, *AT_SOMEONE)

# Insults count more after someone is named.
TARGETS: Arcs = {("open", c): ("aimed", 1.0) for c in AT_SOMEONE} | {("aimed", OFFENCE): ("aimed", 1.5)}
# A threat counts once it has both its verb and its object, in either order.
THREATS: Arcs = {
    ("open", THREAT): ("raised", 0.0), ("open", TARGET): ("open", 0.0), ("open", OBJECT): ("named", 0.0),
    ("raised", THREAT): ("raised", 0.0), ("raised", TARGET): ("open", 1.0), ("raised", OBJECT): ("open", 1.0),
    ("named", THREAT): ("open", 1.0), ("named", TARGET): ("named", 0.0), ("named", OBJECT): ("named", 0.0),
}
REPORTS: Arcs = {("open", REPORT): ("quoted", 1.0)} | {("quoted", c): ("quoted", 0.5) for c in WEIGHTY}
# A negation reaches the next two words.
NEGATIONS: Arcs = {(s, NEGATION): ("denied", 1.0) for s in ("open", "denied", "fading")}
NEGATIONS |= {("denied", c): ("fading", 0.3 if c in WEIGHTY else 1.0) for c in CLASSES if c != NEGATION}
NEGATIONS |= {("fading", c): ("open", 0.3 if c in WEIGHTY else 1.0) for c in CLASSES if c != NEGATION}


def compose(*machines: Arcs) -> tuple[list[list[int]], list[list[float]]]:
    """The product of machines that read the same words: next state and factor by state and class."""
    states = {("open",) * len(machines): 0}
    steps, factors = [], []
    for state in (queue := [*states]):
        row, weights = [], []
        for word_class in CLASSES:
            moves = [m.get((s, word_class), (s, 1.0)) for m, s in zip(machines, state)]
            to = tuple(move[0] for move in moves)
            if to not in states:
                states[to] = len(states)
                queue.append(to)
            row.append(states[to])
            weights.append(float(np.prod([move[1] for move in moves])))
        steps.append(row)
        factors.append(weights)
    return steps, factors


def word_measure(stems: dict[str, float]):
    """A function giving a word's class, its weight and whether the clause ends after it."""
    classes = {w: c for c, words in WORD_CLASSES.items() for w in words.split()}

    def class_of(word: str) -> int:
        """The class of the word itself, or of the longest beginning listed with a star."""
        beginnings = (word[:n] + "*" for n in range(len(word), 2, -1))
        return next((classes[w] for w in (word, *beginnings) if w in classes), OTHER)

    def measure(chunk: str) -> tuple[int, float, bool]:
        word = chunk.lower().replace("’", "'").strip(SIGNS)
        weight = max((stems[stem] for stem in stems_of(word) if stem in stems), default=0.0)
        word_class = OFFENCE if weight else class_of(word)
        return word_class, THREAT_WEIGHT if word_class in (THREAT, *AT_SOMEONE) else weight, chunk.endswith(CLAUSE_ENDS)

    return measure


@dataclass
class ClauseGrammar:
    """Scores texts by their matched clauses, given the weights of offending word stems."""

    stems: dict[str, float]
    machine: tuple[list[list[int]], list[list[float]]] = field(
        default_factory=lambda: compose(TARGETS, THREATS, NEGATIONS, REPORTS)
    )

    def __post_init__(self) -> None:
        self.cache = WordCache(word_measure(self.stems), 3)

    def clause(self, classes: list[int], weights: list[float]) -> float:
        steps, factors = self.machine
        state, total = 0, 0.0
        for word_class, weight in zip(classes, weights):
            total += weight * factors[state][word_class]
            state = steps[state][word_class]
        return total

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: logarithms of its clause weights in all, per 100 words, and of its number of matched clauses."""
        rows, ends = self.cache.rows(texts)
        out = np.zeros((len(texts), 3))
        classes, weights = rows[:, 0].astype(np.int64), rows[:, 1]
        clause_ends = np.union1d(np.flatnonzero(rows[:, 2]) + 1, ends)
        hits = np.flatnonzero((classes == OFFENCE) | (classes == THREAT))
        matched = np.unique(np.searchsorted(clause_ends, hits, side="right"))
        totals, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for number in matched:
            start, end = clause_ends[number - 1] if number else 0, clause_ends[number]
            weight = self.clause(classes[start:end].tolist(), weights[start:end].tolist())
            text = np.searchsorted(ends, start, side="right")
            totals[text] += weight
            counts[text] += weight > 0
        words = np.diff(ends, prepend=0)
        out[:, 0] = np.log1p(totals)
        out[:, 1] = np.log1p(100 * totals / np.maximum(words, 20))
        out[:, 2] = np.log1p(counts)
        return out


def stems_of(word: str) -> list[str]:
    """The word, and its beginnings of five to eight letters."""
    return [word, *(word[:n] for n in range(5, min(9, len(word))))] if len(word) > 3 else []


def offending_stems(sample: DataFrame, least_share: float = 0.01, least_weight: float = 1.5) -> dict[str, float]:
    """Stems found in at least ``least_share`` of the toxic texts, weighted by their log odds of being toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [Counter(), Counter()]
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w.strip(SIGNS) for w in text.lower().split()}
                found[toxic].update({stem for word in words for stem in stems_of(word)})
            for toxic, counts in enumerate(found):
                yield pa.record_batch(
                    [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64()), pa.array([toxic] * len(counts))],
                    names=["stem", "n", "toxic"],
                )

    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.select("text", "toxic").mapInArrow(count, "stem string, n long, toxic long").groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1.0) / ((F.col("clean") + 0.5) / (clean + 1.0)))
    kept = counts.filter(F.col("toxic") >= max(3, least_share * toxic)).select("stem", weight.alias("w"))
    return {row["stem"]: row["w"] for row in kept.filter(F.col("w") >= least_weight).collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights, the constant first, by Newton's method; with one class only the constant differs from 0."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3, *[penalty] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float]
    weights: np.ndarray

    def scorer(self):
        """A function from a list of texts to their scores between 0 and 1."""
        grammar = ClauseGrammar(self.stems)

        def score(texts: list[str | None]) -> np.ndarray:
            return 1 / (1 + np.exp(-np.clip(self.weights[0] + grammar.features(texts) @ self.weights[1:], -30, 30)))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000) -> ToxicityModel:
    """Learn offending stems and the scale of scores from at most ``max_texts`` labelled texts.

    The sample is the labelled documents with the lowest hashes of ``doc_id``.
    Rows without text or label are left out; without any, every score is 0.5.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.select("doc_id", "text").filter("text is not null")
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    stems = offending_stems(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(stems)
        for batch in small_batches(batches):
            x = grammar.features(batch.column(0).to_pylist())
            yield pa.record_batch([*map(pa.array, x.T), batch.column(1)], names=["a", "b", "c", "toxic"])

    rows = np.array(sample.mapInArrow(features, "a double, b double, c double, toxic long").collect(), dtype=float)
    rows = rows.reshape(-1, 4)
    return ToxicityModel(stems, fit_logistic(rows[:, :3], rows[:, 3]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; null and empty texts score as texts without offences."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in small_batches(batches):
            yield pa.record_batch([batch.column(0), pa.array(scorer(batch.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in small_batches(batches):
            yield batch.filter(pa.array(scorer(batch.column(place).to_pylist()) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def learned_from(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model of the labelled documents that are not held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all ``documents``; ``predicted`` is 1 from a score of 0.7 on."""
    scores = score_toxicity(read(spark, folder, "documents"), learned_from(spark, folder))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
