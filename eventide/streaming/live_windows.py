"""Live windows handed over as a whole: a SQL statement or a function sees each finished window once.

Readings wait as plain rows until the watermark has passed the last instant of
their window. The rows of all windows that a micro-batch finishes are then
given to the caller's step, whose rows are appended to the output. Each reading
is judged by the watermark at its own arrival, so the result does not depend on
where the input is split into micro-batches.

A repeated delivery meets its first copy among the waiting rows, or finds its
window finished and is dropped like any late reading. So nothing has to be
remembered about windows that are done.

A micro-batch writes its results first and what waits last. Results without
the latter are not read, and a batch that is run again replaces both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import pair_is_late
from eventide.operators.watermarks import feed_watermark
from eventide.operators.windows import apply_to_windows, with_tumbling
from eventide.plans.common import arrival_block_count
from eventide.sources.readings import is_valid, readings_as_table
from eventide.sources.tables import finished_batches, last_batch, read_table, write_table
from eventide.streaming.feed import read_readings_stream

# A row without a reading holds the clock.
WAITING_SCHEMA = (
    "reading_id bigint, location string, temp double, time bigint, received_at timestamp, "
    "window_start_ms bigint, window_end_ms bigint, clock bigint"
)
END = (1 << 62)  # a clock that has passed every window

Step = Callable[[DataFrame], DataFrame]


def with_statement(statement: str, view: str = "room_temps") -> Step:
    """A step that answers ``statement`` over the view ``view`` with location, tempF and rowtime.

    The view holds whole windows only, so a statement that groups by the same
    windows gives each group once.
    """

    def step(finished: DataFrame) -> DataFrame:
        readings_as_table(finished).createOrReplaceTempView(view)
        return finished.sparkSession.sql(statement)

    return step


def with_function(func: Callable, schema: str, batched: bool = False) -> Step:
    """A step that gives ``func`` each window's location and bounds, and its readings in arrival order.

    It may return any number of rows. See ``apply_to_windows``.
    """
    window, order = ["location", "window_start_ms", "window_end_ms"], ["received_at", "reading_id"]
    return lambda finished: apply_to_windows(finished, window, order, func, schema, batched)


def _finish(waiting: DataFrame, clock: int, step: Step, output_dir: str, name: str) -> None:
    """Write the results of the windows that ``clock`` has passed, and then the rows that go on waiting."""
    done = F.col("window_end_ms") - 1 <= clock
    write_table(step(waiting.where(done)), f"{output_dir}/results/{name}")
    kept = waiting.where(~done).withColumn("clock", F.lit(clock))
    now = waiting.sparkSession.createDataFrame([(clock,)], "clock bigint")
    write_table(kept.unionByName(now, allowMissingColumns=True), f"{output_dir}/waiting/{name}")


def _add_batch(readings: DataFrame, number: int, step: Step, output_dir: str, window_ms: int) -> None:
    spark = readings.sparkSession
    if read_table(spark, f"{output_dir}/waiting/end", WAITING_SCHEMA) is not None:
        raise ValueError(f"the feed in {output_dir} has been finished; a new feed needs a new folder")
    latest = readings.agg(F.max("time")).first()[0]
    if latest is None:
        return
    last = last_batch(spark, f"{output_dir}/waiting", before=number)
    before = spark.read.schema(WAITING_SCHEMA).parquet(last[1]) if last else spark.createDataFrame([], WAITING_SCHEMA)
    clock = before.agg(F.max("clock")).first()[0]
    seen = feed_watermark(readings.dropDuplicates(["reading_id"]), n_blocks=arrival_block_count(readings))
    arrived = with_tumbling(seen.withColumn("wm_ms", F.greatest("wm_ms", F.lit(clock).cast("bigint"))), "time", window_ms)
    in_time = arrived.where(~pair_is_late(F.col("wm_ms"), F.col("window_end_ms"))).drop("wm_ms")
    old = before.drop("clock").where("reading_id is not null")
    waiting = old.unionByName(in_time.join(old.select("reading_id"), "reading_id", "left_anti")).persist()
    try:
        _finish(waiting, latest if clock is None else max(clock, latest), step, output_dir, f"batch={number}")
    finally:
        waiting.unpersist()


def run_live_windows(
    spark: SparkSession,
    step: Step,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    window_ms: int = 3_000,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start (or resume) applying ``step`` to finished windows; returns the streaming query handle."""

    def handle(readings: DataFrame, number: int) -> None:
        readings.persist()
        try:
            _add_batch(readings, number, step, output_dir, window_ms)
        finally:
            readings.unpersist()

    writer = (
        read_readings_stream(spark, source_dir, files_per_batch)
        .where(is_valid())
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finish_live_windows(spark: SparkSession, step: Step, output_dir: str) -> None:
    """Apply ``step`` to the windows that are still open, after the feed has ended for good."""
    if last := last_batch(spark, f"{output_dir}/waiting"):
        waiting = spark.read.schema(WAITING_SCHEMA).parquet(last[1]).drop("clock").where("reading_id is not null")
        _finish(waiting, END, step, output_dir, "end")


def read_results(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All rows that ``step`` gave, each once."""
    numbers = finished_batches(spark, f"{output_dir}/waiting")
    results = finished_batches(spark, f"{output_dir}/results")
    paths = [results[n] for n in numbers]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    if read_table(spark, f"{output_dir}/waiting/end", WAITING_SCHEMA) is None:
        return rows
    return rows.unionByName(read_table(spark, f"{output_dir}/results/end", schema))
