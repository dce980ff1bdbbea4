"""Structured Streaming over arrival logs: marker rows are each log's watermark.

Each micro-batch is a Spark job of its own, which writes one batch of the
output table: results, open sessions or windows, and each log's clock. The
clock at a record is the largest marker before it in the micro-batch or in
earlier ones. A batch that is run again replaces what it wrote before, so
nothing is lost or repeated.

Repeated elements are told by ``(log_id, seq)``. An element that lands behind
later ones takes its turn when it lands, and records too late for a session or
window are counted in ``read_late``. ``finish_logs`` closes what is open once
the logs have ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.labels import record_label, window_text
from eventide.operators.lateness import pair_is_late
from eventide.operators.scans import rank_in_order
from eventide.operators.session_engine import NEVER
from eventide.operators.session_panes import COMPONENT_BLOCK_MS
from eventide.operators.watermarks import log_clock
from eventide.operators.windows import with_sliding
from eventide.session import adaptive_plans
from eventide.sources import schemas
from eventide.sources.tables import finished_batches, last_batch, read_table, write_table
from eventide.streaming.deliveries import new_rows
from eventide.streaming.open_sessions import RESULT, STATE, STATE_NAMES, add_records

TABLE_SCHEMA = f"log_id bigint, key int, {RESULT}, {STATE}, members array<struct<seq:bigint,label:string>>, batch bigint"
RECORD_SCHEMA = "log_id bigint, key int, seq bigint, ts_ms bigint, last boolean, label string, wm_ms bigint, clock_ms bigint"

IS_RESULT = "out in ('pane', 'session', 'window')"
# Panes are numbered in blocks of this much clock time.
PANE_BLOCK_MS = 1_000


@dataclass(frozen=True)
class SessionJob:
    """Keyed (or non-keyed) sessions; emits panes, or closed sessions only.

    Records for which ``early_when``, a condition over their columns, is true
    ask for an early result; null counts as false.
    """

    gap_ms: int
    keyed: bool = True
    lateness_ms: int = 0
    early: bool = False
    emit: str = "panes"  # "panes" or "sessions"
    session_lines: bool = False
    pane_prefix: str | None = None  # print panes with all members so far, after this text
    early_when: Column | None = None  # by default the column ``last``

    def add(self, arrived: DataFrame, still_open: DataFrame) -> DataFrame:
        rows = add_records(
            arrived.withColumn("units", F.lit(0).cast("bigint")), still_open,
            keys=["log_id", "key"] if self.keyed else ["log_id"], order_by=["seq"], gap_ms=self.gap_ms,
            block_ms=COMPONENT_BLOCK_MS, lateness_ms=self.lateness_ms, early=self.early, lines=self.session_lines,
            pane_prefix=self.pane_prefix, panes=self.emit == "panes",
        )
        return rows.where(F.col("out").isin(self.emit.removesuffix("s"), "open", "late"))


@dataclass(frozen=True)
class SlidingJob:
    size_ms: int
    slide_ms: int

    def add(self, arrived: DataFrame, still_open: DataFrame) -> DataFrame:
        window = ["log_id", "window_start_ms", "window_end_ms"]
        late = pair_is_late(F.col("wm_ms"), F.col("window_end_ms"))
        pairs = with_sliding(arrived, "ts_ms", self.size_ms, self.slide_ms).withColumn("late", late)
        new = pairs.groupBy(*window, "clock_ms", "late").agg(F.collect_list(F.struct("seq", "label")).alias("members"))
        old = still_open.select(*window, "clock_ms", F.lit(False).alias("late"), "members")
        both = new.unionByName(old).groupBy(*window, "clock_ms", "late").agg(
            F.array_sort(F.flatten(F.collect_list("members"))).alias("members")
        )
        done = F.coalesce(F.col("window_end_ms") - 1 <= F.col("clock_ms"), F.lit(False))
        kind = F.when(F.col("late"), "late").when(done, "window").otherwise("open")
        labels = F.array_join(F.transform("members", lambda m: m["label"]), ",")
        line = F.concat(window_text(F.col("window_start_ms"), F.col("window_end_ms")), F.lit(" triggered : "), labels)
        return both.select(
            *window, kind.alias("out"), F.size("members").cast("bigint").alias("n_rows"),
            F.when(kind == "window", line).alias("line"), F.when(kind == "open", F.col("members")).alias("members"),
        )


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arrival-log files landing in ``source_dir``, read with the declared schema."""
    return (
        spark.readStream.schema(schemas.ARRIVAL_LOG)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _table(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TABLE_SCHEMA)


def _add_batch(job: SessionJob | SlidingJob, elements: DataFrame, number: int, output_dir: str) -> None:
    """Write batch ``number`` of the output table: what was open before it, and new elements."""
    spark = elements.sparkSession
    if read_table(spark, f"{output_dir}/end", TABLE_SCHEMA) is not None:
        raise ValueError(f"the logs in {output_dir} have been finished; new logs need a new folder")
    elements = new_rows(elements, f"{output_dir}/seen", number, ids=["log_id", "seq"], along=F.col("seq"), feed=F.col("log_id"))
    if elements.isEmpty():
        return
    earlier = last_batch(spark, output_dir, before=number)
    last = _table(spark, *([earlier[1]] if earlier else []))
    before = last.where("out = 'clock'").select("log_id", F.col("w_emit").alias("before_ms"))
    clocked = log_clock(elements.withColumn("wm_us", F.unix_micros("wm_ts")), copies=["seq"])
    raised = elements.groupBy("log_id").agg(F.floor(F.max(F.unix_micros("wm_ts")) / 1000).cast("bigint").alias("before_ms"))
    clocks = before.unionByName(raised).groupBy("log_id").agg(F.max("before_ms").alias("clock_ms"))
    asks = getattr(job, "early_when", None)
    flag = F.coalesce(F.col("last") if asks is None else asks, F.lit(False))
    arrived = (
        clocked.where("wm_ts is null and ts is not null")
        .join(before, "log_id", "left")
        .join(clocks, "log_id", "left")
        .select(
            "log_id", "key", "seq", F.unix_millis("ts").alias("ts_ms"), flag.alias("last"),
            record_label(F.col("value"), F.unix_millis("ts"), flag).alias("label"),
            F.greatest("wm_ms", "before_ms").alias("wm_ms"), "clock_ms",
        )
    )
    still_open = last.where("out = 'open'").join(clocks, "log_id", "left")
    kept = clocks.select("log_id", F.lit("clock").alias("out"), F.col("clock_ms").alias("w_emit"))
    _write(job.add(arrived, still_open).unionByName(kept, allowMissingColumns=True), number, f"{output_dir}/batch={number}")


def _write(rows: DataFrame, number: int, path: str) -> None:
    shaped = rows.sparkSession.createDataFrame([], TABLE_SCHEMA).unionByName(
        rows.withColumn("batch", F.lit(number).cast("bigint")), allowMissingColumns=True
    )
    write_table(shaped, path)


def run_log_stream(
    spark: SparkSession,
    job: SessionJob | SlidingJob,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    sink_format: str = "parquet",
):
    """Start (or resume) a log replay; returns the streaming query handle.

    ``sink_format`` "console" also prints the results of each micro-batch.
    """

    def handle(elements: DataFrame, number: int) -> None:
        elements.persist()
        try:
            with adaptive_plans(elements.sparkSession):
                _add_batch(job, elements, number, output_dir)
        finally:
            elements.unpersist()
        if sink_format == "console" and (path := finished_batches(spark, output_dir).get(number)):
            _table(spark, path).where(IS_RESULT).drop(*STATE_NAMES, "members").show(truncate=False)

    writer = (
        read_log_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finish_logs(spark: SparkSession, job: SessionJob | SlidingJob, output_dir: str) -> None:
    """Emit what is still open, after the logs have ended for good."""
    if batch := last_batch(spark, output_dir):
        still_open = _table(spark, batch[1]).where("out = 'open'").withColumn("clock_ms", F.lit(NEVER))
        rows = job.add(spark.createDataFrame([], RECORD_SCHEMA), still_open)
        _write(rows, batch[0] + 1, f"{output_dir}/end")


def _written(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = _table(spark, *finished_batches(spark, output_dir).values())
    end = read_table(spark, f"{output_dir}/end", TABLE_SCHEMA)
    return rows if end is None else rows.unionByName(end)


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Panes, closed sessions or finished windows, each once."""
    return _written(spark, output_dir).where(IS_RESULT).drop(*STATE_NAMES, "members")


def read_late(spark: SparkSession, output_dir: str) -> DataFrame:
    """How many records came too late for a session or window, by micro-batch."""
    late = _written(spark, output_dir).where("out = 'late'")
    return late.select("log_id", "key", "window_start_ms", "window_end_ms", "n_rows", "batch")


def _ts(col: str) -> F.Column:
    return F.timestamp_millis(col)


def session_rows(rows: DataFrame, keyed: bool = True, lines: bool = False) -> DataFrame:
    cols = ["log_id"] + (["key"] if keyed else []) + [
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "n_rows",
    ]
    return rows.select(*cols, *(["line"] if lines else []))


def pane_rows(rows: DataFrame, fire_ts: bool = True, lines: bool = False) -> DataFrame:
    """Panes, numbered per log and key in the order they were emitted, or their printed lines."""
    blocked = rows.withColumns({"_key": F.coalesce("key", F.lit(0)), "_block": F.floor(F.col("w_emit") / PANE_BLOCK_MS)})
    rows = rank_in_order(
        blocked, partition_by=["log_id", "_key"], block="_block",
        order_by=["w_emit", "batch", "phase", "order_t", "window_start_ms"], name="pane_no",
    )
    if lines:
        return rows.select("log_id", "key", "pane_no", _ts("fire_ts_ms").alias("fire_ts"), "pane", "line")
    cols = [
        "log_id",
        "key",
        "pane_no",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "pane",
    ]
    if fire_ts:
        cols.append(_ts("fire_ts_ms").alias("fire_ts"))
    return rows.select(*cols, "n_rows", "n_new")


def window_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "log_id",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "n_rows",
        "line",
    )
