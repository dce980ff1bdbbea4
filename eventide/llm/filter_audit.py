"""How five text filters overlap, and what each order of applying them removes.

Documents are read as a stream of files, so an audit can go on as a corpus
grows. Four filters look at one text alone. The fifth, repeated text, depends
on what else has arrived: of equal texts, the one with the smallest ``doc_id``
passes. Spark's keyed state remembers who that is. When a smaller id arrives
later, the verdict given before is taken back: the counters get -1 for the old
combination of failed filters and +1 for the new one. Counters only add up, so
files may arrive in any order and in any number of micro-batches.

From the counts of each combination of failures, all 120 orders of the filters
follow without another look at the texts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.llm.tables import read, small_batches
from eventide.session import checkpoint_dir

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << bit for bit in range(5))
CAPITAL_LETTERS, LISTED_SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
NO_ID = (1 << 63) - 1

COUNTER = ["part", "failed", "quality", "toxic"]
COUNTER_SCHEMA = "part string, failed int, quality int, toxic int, n long"
ROW = ["digest", "doc_id", *COUNTER, "n"]
ROW_SCHEMA = f"digest string, doc_id long, {COUNTER_SCHEMA}"
STATE_SCHEMA = ", ".join(f"{f.split()[0]} array<{f.split()[1]}>" for f in ROW_SCHEMA.split(", "))


def failed_filters(text: str) -> int:
    """The filters that a text fails on its own, as a sum of bits."""
    data = text.encode()
    words = data.split()  # at spaces and the control characters 9 to 13
    capitals = len(data) - len(data.translate(None, CAPITAL_LETTERS))
    failed = SHORT if len(words) < 100 else 0
    failed |= REPETITIVE if 100 * len(set(words)) < 80 * len(words) else 0
    failed |= CAPITALS if 100 * capitals > 10 * len(text) else 0
    return failed | (SYMBOLS if len(data.translate(None, LISTED_SYMBOLS)) < len(data) else 0)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``part``, ``digest`` and ``failed`` of each document, without its text."""
    for batch in small_batches(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        failed = pa.array(map(failed_filters, texts), pa.int32())
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.string()), failed]
        yield pa.record_batch(columns, names=["doc_id", "part", "digest", "failed"])


def _combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the rows of each text before they are shuffled.

    Only the smallest id here can be the smallest of all, so the other rows
    lose theirs. A text then sends few rows, however many copies it has.
    """
    for rows in frames:
        least = rows.groupby("digest")["doc_id"].transform("min")
        rows["doc_id"] = rows["doc_id"].where(rows["doc_id"] == least, NO_ID)
        yield rows.groupby(ROW[:-1]).size().rename("n").reset_index()


def _update_texts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows change in the counters; the state holds the rows with each text's smallest id."""
    new = pd.concat(frames)[ROW]
    old = pd.DataFrame(dict(zip(ROW, state.get if state.exists else [[]] * len(ROW)))).astype(new.dtypes.to_dict())
    rows = pd.concat([new.assign(known=False), old.assign(known=True)], ignore_index=True)
    first = rows["doc_id"] == rows.groupby("digest")["doc_id"].transform("min")
    state.update(tuple(rows.loc[first, name].tolist() for name in ROW))
    changed = rows[~rows["known"] | ~first]
    overtaken = changed[changed["known"]]
    counted = changed.assign(failed=changed["failed"].where(first, changed["failed"] | COPY))
    changes = pd.concat([counted, overtaken.assign(n=-overtaken["n"])])
    yield changes.groupby(COUNTER)["n"].sum().reset_index()


def failure_changes(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """Changes ``n`` of the number of documents by part, failed filters and labels, for a stream ``docs``.

    Texts are kept in ``buckets`` groups, whose state is read and written as
    a whole: take about one for each thousand texts to come, and the same
    number whenever the stream is started again.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    part = F.coalesce("lang", F.lit("")).alias("part")
    judged = docs.select(doc_id, part, "text").mapInArrow(_judge, "doc_id long, part string, digest string, failed int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(_mark(c) for c in ("quality", "toxic")))
    rows = judged.join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"]).select(ROW[:-1])
    return (
        rows.mapInPandas(_combine, ROW_SCHEMA)
        .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(_update_texts, COUNTER_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def _mark(name: str) -> Column:
    return F.max((F.col(name) == 1).cast("int")).alias(name)


def filter_orders(changes: DataFrame) -> DataFrame:
    """What each step of each order of the filters keeps, removes and loses, by part."""
    counts = changes.groupBy(*COUNTER).agg(F.sum("n").alias("n"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "quality", "toxic", "n")).alias("counts"))
    steps = [
        (order, step, 1 << FILTERS.index(name), sum(1 << FILTERS.index(c) for c in order[: step - 1]))
        for order in map("".join, permutations(FILTERS))
        for step, name in enumerate(order, 1)
    ]
    listed = F.from_json(
        F.lit(str([{"filter_order": o, "step": s, "own": own, "before": before} for o, s, own, before in steps])),
        "array<struct<filter_order:string,step:int,own:int,before:int>>",
        {"allowSingleQuotes": "true"},
    )
    own, before = F.col("s.own"), F.col("s.before")

    def total(holds, share=lambda c: F.lit(1)) -> Column:
        def add(so_far, c):
            return so_far + F.when(holds(c), c["n"] * share(c)).otherwise(0).cast("long")

        return F.aggregate("counts", F.lit(0).cast("long"), add)

    def fails(c, filters) -> Column:
        return c["failed"].bitwiseAND(filters) != 0

    def removed(c) -> Column:
        return fails(c, own) & ~fails(c, before)

    # Of all orders, the same share has each failing filter first.
    return parts.select("part", "counts", F.explode(listed).alias("s")).select(
        "part",
        "s.filter_order",
        "s.step",
        total(lambda c: ~fails(c, own + before)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda c: fails(c, own) & fails(c, before)).alias("redundant"),
        total(lambda c: c["failed"] == own).alias("unique_fails"),
        total(lambda c: removed(c) & (c["quality"] == 1)).alias("good_lost"),
        total(lambda c: removed(c) & (c["toxic"] == 1)).alias("toxic_lost"),
        total(lambda c: fails(c, own), lambda c: F.lit(120) / F.bit_count(c["failed"])).alias("shapley"),
    )


def audit_filters(
    spark: SparkSession, docs_path: str, labels: DataFrame, output_dir: str, buckets: int, files_per_batch: int
) -> DataFrame:
    """Count the files that have come to ``docs_path`` since the last call, and report on all so far.

    ``output_dir`` holds the counters and the stream's progress. After a stop
    at any point, the next call goes on where the last one ended. Null texts
    count as empty and null languages as the part ''. A null ``doc_id`` comes
    after all others. Rows equal in id and text are no copies of each other.
    An empty table gives no rows.
    """
    schema = spark.read.parquet(docs_path).schema
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(docs_path)
    (
        failure_changes(docs, labels, buckets)
        .writeStream.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start(f"{output_dir}/changes", format="parquet", outputMode="append")
        .awaitTermination()
    )
    return filter_orders(spark.read.schema(COUNTER_SCHEMA).parquet(f"{output_dir}/changes"))


def document_filter_audit(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The audit of all ``documents``, taken in about ``batches`` micro-batches.

    The table may be one file or a folder; only a pattern lets a stream read both.
    """
    docs = read(spark, folder, "documents")
    files = len(docs.inputFiles())
    return audit_filters(
        spark, f"{folder}/documents.parquet*", read(spark, folder, "labels"),
        f"{checkpoint_dir(spark)}/filter-audit-{uuid.uuid4().hex}",
        buckets=1 + docs.count() // 1_000, files_per_batch=-(-files // batches),
    )
