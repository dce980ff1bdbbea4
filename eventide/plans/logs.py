"""Batch jobs over recorded arrival logs: clocks, labels, sliding windows, batch sessions.

Each ``log_id`` is a separate input; copies of an element (equal log_id and
seq) count once. Markers (rows with ``wm_ts``) set the log's watermark: at
an element it is the largest marker value with smaller seq. Records are
rows without a watermark but with an event time, cut to whole ms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.labels import window_text
from eventide.operators.gap_sessions import gap_sessions, merge_sessions
from eventide.operators.lateness import is_behind, pair_is_late
from eventide.operators.watermarks import log_clock
from eventide.operators.windows import sorted_members, with_sliding
from eventide.plans.common import raw_log
from eventide.session import materialize
from eventide.sources import tables
from eventide.sources.arrival_log import distinct_elements, records, with_label

SLIDE_SIZE_MS = 10
SLIDE_EVERY_MS = 5
KEYED_GAP_MS = 5
GLOBAL_GAP_MS = 3
GAPS_MS = (1, 2, 3, 5, 10, 20, 50, 100, 200, 500, 1_000)

# Distinct elements, records and the marker clock, for the DuckDB statements.
LOG_CLOCK_SQL = """
e AS (SELECT DISTINCT * FROM arrival_log),
c AS (
  SELECT *, max(wm_ts) OVER (PARTITION BY log_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before
  FROM e),
r AS (
  SELECT log_id, seq, key, value, coalesce(last, false) AS last,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(wm_before) // 1000 AS wm_ms
  FROM c WHERE wm_ts IS NULL AND ts IS NOT NULL)"""


def clocked_elements(raw: DataFrame) -> DataFrame:
    """Distinct elements with the log watermark each one saw (``wm_before_us``, ``wm_ms``)."""
    elements = distinct_elements(raw).withColumn("wm_us", F.unix_micros("wm_ts"))
    return log_clock(elements)


def clocked_records(raw: DataFrame) -> DataFrame:
    """Records with ``ts_ms``, ``last`` (null as false) and ``wm_ms`` at arrival."""
    return (
        clocked_elements(raw)
        .where(F.col("wm_ts").isNull() & F.col("ts").isNotNull())
        .select(
            "log_id",
            "seq",
            "key",
            "value",
            F.unix_millis("ts").alias("ts_ms"),
            F.coalesce("last", F.lit(False)).alias("last"),
            "wm_ms",
        )
    )


def log_record_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's display label; flagged records are marked ``last=true``."""
    return with_label(records(raw_log(spark, tables_dir))).select("log_id", "seq", "label")


LOG_RECORD_LABELS_SQL = """
WITH e AS (SELECT DISTINCT * FROM arrival_log)
SELECT log_id, seq,
       'MyRecord(' || coalesce(value, 'null') || ',' || CAST(epoch_us(ts) // 1000 AS VARCHAR)
         || CASE WHEN coalesce(last, false) THEN ',last=true)' ELSE ')' END AS label
FROM e WHERE wm_ts IS NULL AND ts IS NOT NULL
"""


def log_watermark_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the watermark in force when it arrived."""
    return clocked_records(raw_log(spark, tables_dir)).select(
        "log_id",
        "seq",
        "key",
        F.timestamp_millis("ts_ms").alias("ts"),
        F.timestamp_millis("wm_ms").alias("wm_ts"),
        is_behind(F.col("ts_ms"), F.col("wm_ms")).alias("behind"),
    )


LOG_WATERMARK_AT_ARRIVAL_SQL = f"""
WITH {LOG_CLOCK_SQL}
SELECT log_id, seq, key, make_timestamp(ts_ms * 1000) AS ts,
       make_timestamp(wm_ms * 1000) AS wm_ts, coalesce(ts_ms <= wm_ms, false) AS behind
FROM r
"""


def log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: records, markers, invalid rows, keys, time range, final watermark, late count."""
    elems = clocked_elements(raw_log(spark, tables_dir))
    is_marker = F.col("wm_ts").isNotNull()
    is_record = F.col("wm_ts").isNull() & F.col("ts").isNotNull()
    ts_ms = F.unix_millis("ts")
    summary = elems.groupBy("log_id").agg(
        F.count(F.when(is_record, 1)).alias("n_records"),
        F.count(F.when(is_marker, 1)).alias("n_markers"),
        F.count(F.when(~is_marker & ~is_record, 1)).alias("n_invalid"),
        F.countDistinct(F.when(is_record, F.col("key"))).alias("n_keys"),
        F.min(F.when(is_record, ts_ms)).alias("_min_ms"),
        F.max(F.when(is_record, ts_ms)).alias("_max_ms"),
        F.max("wm_ts").alias("final_wm"),
        F.count(F.when(is_record & is_behind(ts_ms, F.col("wm_ms")), 1)).alias("n_behind"),
    )
    return summary.select(
        "log_id",
        "n_records",
        "n_markers",
        "n_invalid",
        "n_keys",
        F.timestamp_millis("_min_ms").alias("min_ts"),
        F.timestamp_millis("_max_ms").alias("max_ts"),
        "final_wm",
        "n_behind",
        F.coalesce(F.col("final_wm") > F.timestamp_millis("_max_ms"), F.lit(False)).alias("ends_flushed"),
    )


LOG_SUMMARY_SQL = f"""
WITH {LOG_CLOCK_SQL}, m AS (
  SELECT log_id,
         count(*) FILTER (WHERE wm_ts IS NOT NULL) AS n_markers,
         count(*) FILTER (WHERE wm_ts IS NULL AND ts IS NULL) AS n_invalid,
         max(wm_ts)::TIMESTAMP AS final_wm
  FROM e GROUP BY log_id),
k AS (
  SELECT log_id, count(*) AS n_records, count(DISTINCT key) AS n_keys,
         min(ts_ms) AS min_ms, max(ts_ms) AS max_ms,
         count(*) FILTER (WHERE ts_ms <= wm_ms) AS n_behind
  FROM r GROUP BY log_id)
SELECT m.log_id, coalesce(k.n_records, 0) AS n_records, m.n_markers, m.n_invalid,
       coalesce(k.n_keys, 0) AS n_keys,
       make_timestamp(k.min_ms * 1000) AS min_ts, make_timestamp(k.max_ms * 1000) AS max_ts,
       m.final_wm, coalesce(k.n_behind, 0) AS n_behind,
       coalesce(m.final_wm > make_timestamp(k.max_ms * 1000), false) AS ends_flushed
FROM m LEFT JOIN k USING (log_id)
"""


def log_late_records(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = SLIDE_SIZE_MS,
    slide_ms: int = SLIDE_EVERY_MS,
) -> DataFrame:
    """Records at or behind their log's watermark and how many sliding windows they miss."""
    recs = clocked_records(raw_log(spark, tables_dir)).where(F.col("ts_ms") <= F.col("wm_ms"))
    last_start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slide_ms))
    missed = sum(
        F.when(pair_is_late(F.col("wm_ms"), last_start - F.lit(i * slide_ms) + F.lit(size_ms)), 1)
        .otherwise(0)
        for i in range(size_ms // slide_ms)
    )
    return recs.select(
        "log_id",
        "seq",
        "key",
        F.timestamp_millis("ts_ms").alias("ts"),
        F.timestamp_millis("wm_ms").alias("wm_ts"),
        missed.cast("int").alias("missed_windows"),
    )


LOG_LATE_RECORDS_SQL = f"""
WITH {LOG_CLOCK_SQL}, p AS (SELECT *, ts_ms - ((ts_ms % 5) + 5) % 5 AS s FROM r)
SELECT log_id, seq, key, make_timestamp(ts_ms * 1000) AS ts, make_timestamp(wm_ms * 1000) AS wm_ts,
       (CASE WHEN wm_ms >= s + 9 THEN 1 ELSE 0 END
        + CASE WHEN wm_ms >= s + 4 THEN 1 ELSE 0 END)::INTEGER AS missed_windows
FROM p WHERE ts_ms <= wm_ms
"""


def log_watermark_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers that repeat or lower their log's watermark, compared in microseconds."""
    elems = clocked_elements(raw_log(spark, tables_dir))
    return elems.where(
        F.col("wm_us").isNotNull() & (F.col("wm_us") <= F.col("wm_before_us"))
    ).select(
        "log_id",
        "seq",
        "wm_ts",
        F.timestamp_micros("wm_before_us").alias("wm_in_force"),
        F.when(F.col("wm_us") == F.col("wm_before_us"), F.lit("repeat"))
        .otherwise(F.lit("lower"))
        .alias("kind"),
    )


LOG_WATERMARK_REGRESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM arrival_log),
c AS (
  SELECT *, max(wm_ts) OVER (PARTITION BY log_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f
  FROM e WHERE wm_ts IS NOT NULL)
SELECT log_id, seq, make_timestamp(epoch_us(wm_ts)) AS wm_ts, make_timestamp(epoch_us(f)) AS wm_in_force,
       CASE WHEN wm_ts = f THEN 'repeat' ELSE 'lower' END AS kind
FROM c WHERE wm_ts <= f
"""


@tables.written
def log_sliding_members(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = SLIDE_SIZE_MS,
    slide_ms: int = SLIDE_EVERY_MS,
) -> DataFrame:
    """Non-keyed sliding windows per log under its watermarks, with member lines.

    Late (record, window) pairs are dropped; each window keeping a record
    prints ``TimeWindow{start=S, end=E} triggered : `` and its kept members'
    labels joined by ',' in arrival order.
    """
    recs = with_label(clocked_records(raw_log(spark, tables_dir)))
    pairs = with_sliding(recs, "ts_ms", size_ms, slide_ms).where(
        ~pair_is_late(F.col("wm_ms"), F.col("window_end_ms"))
    )
    windows = pairs.groupBy("log_id", "window_start_ms", "window_end_ms").agg(
        F.count("*").alias("n_rows"), sorted_members(["seq"], ["label"]).alias("_members")
    )
    line = F.concat(
        window_text(F.col("window_start_ms"), F.col("window_end_ms")),
        F.lit(" triggered : "),
        F.array_join(F.transform("_members", lambda m: m["label"]), ","),
    )
    return windows.select(
        "log_id",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "n_rows",
        line.alias("line"),
    )


_LABELED_SQL = """
lr AS (
  SELECT *, 'MyRecord(' || coalesce(value, 'null') || ',' || CAST(ts_ms AS VARCHAR)
              || CASE WHEN last THEN ',last=true)' ELSE ')' END AS label
  FROM r),
lp AS (SELECT lr.*, ts_ms - ((ts_ms % 5) + 5) % 5 - o AS ws FROM lr, (VALUES (0), (5)) AS t(o))"""

LOG_SLIDING_MEMBERS_SQL = f"""
WITH {LOG_CLOCK_SQL}, {_LABELED_SQL}
SELECT log_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10) * 1000) AS window_end,
       count(*) AS n_rows,
       'TimeWindow{{start=' || CAST(ws AS VARCHAR) || ', end=' || CAST(ws + 10 AS VARCHAR)
         || '}} triggered : ' || string_agg(label, ',' ORDER BY seq) AS line
FROM lp WHERE NOT coalesce(wm_ms >= ws + 9, false)
GROUP BY log_id, ws
"""


def log_sliding_all(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = SLIDE_SIZE_MS,
    slide_ms: int = SLIDE_EVERY_MS,
) -> DataFrame:
    """Every record in both of its sliding windows, ignoring watermarks."""
    pairs = with_sliding(records(raw_log(spark, tables_dir)), "ts_ms", size_ms, slide_ms)
    return (
        pairs.groupBy("log_id", "window_start_ms", "window_end_ms")
        .agg(F.count("*").alias("n_rows"), F.count(F.when(F.col("last"), 1)).alias("n_flagged"))
        .select(
            "log_id",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            "n_rows",
            "n_flagged",
        )
    )


LOG_SLIDING_ALL_SQL = f"""
WITH {LOG_CLOCK_SQL}, {_LABELED_SQL}
SELECT log_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10) * 1000) AS window_end,
       count(*) AS n_rows, count(*) FILTER (WHERE last) AS n_flagged
FROM lp GROUP BY log_id, ws
"""


def batch_sessions(recs: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Sessions over all records regardless of watermarks: bounds, rows, flagged rows."""
    sessions = gap_sessions(
        recs,
        keys=keys,
        ts_ms="ts_ms",
        gap_ms=gap_ms,
        sums={"n_rows": F.count("*"), "n_flagged": F.count(F.when(F.col("last"), 1))},
    )
    return sessions.select(
        *keys,
        F.timestamp_millis("session_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("last_ms") + F.lit(gap_ms)).alias("window_end"),
        "n_rows",
        "n_flagged",
    )


def log_keyed_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """Per log and key, gap sessions over all records: the backfill view of keyed sessions."""
    return batch_sessions(records(raw_log(spark, tables_dir)), ["log_id", "key"], gap_ms)


def log_global_sessions_batch(
    spark: SparkSession, tables_dir: str, gap_ms: int = GLOBAL_GAP_MS
) -> DataFrame:
    """Per log, non-keyed gap sessions over all records: the backfill view of the session job."""
    return batch_sessions(records(raw_log(spark, tables_dir)), ["log_id"], gap_ms)


def log_gap_report(spark: SparkSession, tables_dir: str, gaps_ms: Sequence[int] = GAPS_MS) -> DataFrame:
    """For each session gap, how well keyed sessions match the records flagged as last.

    The sessions of each gap are merged into those of the next wider one, so
    the log is read once and later steps work on ever fewer rows.
    """
    keys, sums = ["log_id", "key"], ["n_rows", "n_flags"]
    sessions = records(raw_log(spark, tables_dir)).groupBy(*keys, F.col("ts_ms").alias("session_start_ms")).agg(
        F.max("ts_ms").alias("last_ms"), F.count("*").alias("n_rows"), F.count(F.when(F.col("last"), 1)).alias("n_flags")
    )
    reports = []
    for gap in sorted(gaps_ms):
        sessions = materialize(merge_sessions(sessions, keys=keys, gap_ms=gap, sums=sums))
        reports.append(
            sessions.agg(
                F.lit(gap).cast("bigint").alias("gap_ms"),
                F.count("*").alias("n_sessions"),
                F.count(F.when(F.col("n_flags") == 1, 1)).alias("n_one_flag"),
                F.count(F.when(F.col("n_flags") == 0, 1)).alias("n_no_flag"),
                F.max("n_rows").alias("max_rows"),
                F.max(F.col("last_ms") - F.col("session_start_ms")).alias("max_span_ms"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


LOG_GAP_REPORT_SQL = f"""
WITH e AS (SELECT DISTINCT log_id, seq, key, epoch_us(ts) // 1000 AS ts_ms, last FROM arrival_log WHERE wm_ts IS NULL AND ts IS NOT NULL),
g AS (SELECT unnest([{", ".join(map(str, GAPS_MS))}])::BIGINT AS gap_ms),
d AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY gap_ms, log_id, key ORDER BY ts_ms, seq) AS silence FROM e, g),
n AS (
  SELECT *, count(*) FILTER (WHERE silence IS NULL OR silence > gap_ms)
              OVER (PARTITION BY gap_ms, log_id, key ORDER BY ts_ms, seq) AS session FROM d),
s AS (
  SELECT gap_ms, count(*) AS n, count(*) FILTER (WHERE last) AS flags, max(ts_ms) - min(ts_ms) AS span
  FROM n GROUP BY gap_ms, log_id, key, session)
SELECT gap_ms, count(*) AS n_sessions, count(*) FILTER (WHERE flags = 1) AS n_one_flag,
       count(*) FILTER (WHERE flags = 0) AS n_no_flag, max(n) AS max_rows, max(span) AS max_span_ms
FROM s GROUP BY gap_ms
"""


def log_key_skew(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """Per log, how much of it its busiest key and its biggest keyed session hold.

    A key holding a large share of a log, or one session holding most of a
    key, is what makes keyed window jobs lopsided; this report finds them.
    The busiest key has the most records (ties: a non-null key, then the
    smallest); the biggest session is the keyed gap session (as in
    ``log_keyed_sessions``) with the most records (ties: a non-null key, the
    smallest key, then the earliest start). Everything is partial
    aggregation over the sessions, so a hot key is summed map-side and no
    log's keys are gathered in one place.
    """
    sessions = gap_sessions(
        records(raw_log(spark, tables_dir)),
        keys=["log_id", "key"],
        ts_ms="ts_ms",
        gap_ms=gap_ms,
        sums={"n_rows": F.count("*")},
    )
    per_key = sessions.groupBy("log_id", "key").agg(
        F.sum("n_rows").alias("n_key"),
        F.min(
            F.struct(
                (-F.col("n_rows")).alias("neg_rows"),
                F.col("session_start_ms").alias("start_ms"),
                F.col("last_ms").alias("last_ms"),
            )
        ).alias("big"),
    )
    # Non-null keys sort first; the flag settles nulls, so the key itself breaks ties.
    key_order = [F.col("key").isNull().alias("null_key")]
    per_log = per_key.groupBy("log_id").agg(
        F.sum("n_key").alias("n_records"),
        F.count("key").alias("n_keys"),
        F.min(F.struct((-F.col("n_key")).alias("neg"), *key_order, F.col("key"))).alias("top"),
        F.min(
            F.struct(
                F.col("big.neg_rows").alias("neg"),
                *key_order,
                F.col("key"),
                F.col("big.start_ms").alias("start_ms"),
                F.col("big.last_ms").alias("last_ms"),
            )
        ).alias("big"),
    )
    return per_log.select(
        "log_id",
        "n_records",
        "n_keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).alias("top_key_records"),
        ((-F.col("top.neg")) / F.col("n_records")).alias("top_key_share"),
        F.col("big.key").alias("biggest_session_key"),
        (-F.col("big.neg")).alias("biggest_session_records"),
        F.timestamp_millis("big.start_ms").alias("biggest_session_start"),
        F.timestamp_millis(F.col("big.last_ms") + F.lit(gap_ms)).alias("biggest_session_end"),
    )


LOG_KEY_SKEW_SQL = f"""
WITH {LOG_CLOCK_SQL}, g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY log_id, key ORDER BY ts_ms, seq)
                      <= {KEYED_GAP_MS} THEN 0 ELSE 1 END AS is_new
  FROM r),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY log_id, key ORDER BY ts_ms, seq) AS sid FROM g),
ss AS (SELECT log_id, key, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS n
       FROM s GROUP BY log_id, key, sid),
k AS (SELECT log_id, key, count(*) AS n FROM r GROUP BY log_id, key),
tk AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY n DESC, key ASC NULLS LAST) AS rn
       FROM k),
bs AS (SELECT *, row_number() OVER (PARTITION BY log_id
                                    ORDER BY n DESC, key ASC NULLS LAST, start_ms) AS rn
       FROM ss),
tot AS (SELECT log_id, count(*) AS n_records, count(DISTINCT key) AS n_keys FROM r GROUP BY log_id)
SELECT tot.log_id, tot.n_records, tot.n_keys, tk.key AS top_key, tk.n AS top_key_records,
       tk.n / tot.n_records AS top_key_share, bs.key AS biggest_session_key,
       bs.n AS biggest_session_records, make_timestamp(bs.start_ms * 1000) AS biggest_session_start,
       make_timestamp((bs.last_ms + {KEYED_GAP_MS}) * 1000) AS biggest_session_end
FROM tot JOIN tk ON tk.log_id = tot.log_id AND tk.rn = 1
         JOIN bs ON bs.log_id = tot.log_id AND bs.rn = 1
"""


def _batch_sessions_sql(keys: str, gap: int) -> str:
    return f"""
WITH {LOG_CLOCK_SQL}, g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY {keys} ORDER BY ts_ms, seq) <= {gap}
                 THEN 0 ELSE 1 END AS is_new
  FROM r),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY {keys} ORDER BY ts_ms, seq) AS sid FROM g)
SELECT {keys}, make_timestamp(min(ts_ms) * 1000) AS window_start,
       make_timestamp((max(ts_ms) + {gap}) * 1000) AS window_end,
       count(*) AS n_rows, count(*) FILTER (WHERE last) AS n_flagged
FROM s GROUP BY {keys}, sid
"""


LOG_KEYED_SESSIONS_SQL = _batch_sessions_sql("log_id, key", KEYED_GAP_MS)
LOG_GLOBAL_SESSIONS_BATCH_SQL = _batch_sessions_sql("log_id", GLOBAL_GAP_MS)
