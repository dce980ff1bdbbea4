"""Session jobs over arrival logs under their explicit watermarks.

Per log and key (or per log, for the non-keyed jobs), records are handled
in arrival order with the watermark they saw. Closed sessions never reopen,
a record whose merged session is already behind the watermark is dropped,
flagged records ask for early results, and allowed lateness keeps a closed
session a while for late updates. The rules live in
``eventide.operators.session_engine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import session_panes as sp
from eventide.operators.scans import running
from eventide.operators.watermarks import log_clock, next_rise, rise_at_or_after, seq_block
from eventide.operators.windows import sorted_members
from eventide.plans.common import raw_log
from eventide.session import materialize
from eventide.sources import tables
from eventide.sources.arrival_log import distinct_elements, with_label

KEYED_GAP_MS = 5
GLOBAL_GAP_MS = 3
ALLOWED_LATENESS_MS = 10
EARLY_LINE_PREFIX = "[apply] "
# The key of every record in the jobs over a whole log.
ONE_KEY = 0


def session_records(
    raw: DataFrame,
    *,
    gap_ms: int,
    exact_order: bool = True,
    labels: bool = False,
    early_when: F.Column | None = None,
) -> DataFrame:
    """Records with their watermark and, for ``exact_order``, the clock-rise facts.

    ``early_when`` is the completion predicate: a boolean expression over
    the raw columns marking records that ask for an early result (default:
    the ``last`` flag, null read as false). It becomes the ``last`` column.

    The result feeds several scans that each read it twice, so it is written
    once to the checkpoint folder.

    ``wm_ms`` is the log watermark at the record; ``next_rise_ms`` the value
    of the first clock advance after it; ``rise_at_ts`` and ``rise_at_end``
    the first advances reaching the record's time and its interval's last
    instant. Together they say at which marker each timer fires.
    """
    clocked = log_clock(raw.withColumn("wm_us", F.unix_micros("wm_ts")), copies=["seq"])
    if exact_order:
        clocked = materialize(next_rise(clocked))
    is_record = F.col("wm_ts").isNull() & F.col("ts").isNotNull()
    cols = [
        "log_id",
        "seq",
        "key",
        "value",
        F.unix_millis("ts").alias("ts_ms"),
        F.coalesce(
            early_when if early_when is not None else F.col("last"), F.lit(False)
        ).alias("last"),
        "wm_ms",
    ]
    if exact_order:
        cols.append("next_rise_ms")
    recs = clocked.where(is_record).select(*cols)
    if exact_order:
        rises = clocked.where(F.col("rise_ms").isNotNull()).select("log_id", "rise_ms")
        recs = rise_at_or_after(recs, rises, value="ts_ms", name="rise_at_ts")
        recs = rise_at_or_after(recs, rises, value=F.col("ts_ms") + F.lit(gap_ms - 1), name="rise_at_end")
    if labels:
        recs = with_label(recs)
    return materialize(recs)


def _run(
    spark: SparkSession,
    tables_dir: str,
    *,
    keyed: bool,
    gap_ms: int,
    outputs,
    lateness_ms: int = 0,
    early: bool = False,
    exact_order: bool = True,
    labels: bool = False,
    line_prefix: str | None = None,
    session_lines: bool = False,
    early_when: F.Column | None = None,
    split_simple: bool = False,
) -> DataFrame:
    recs = session_records(
        raw_log(spark, tables_dir),
        gap_ms=gap_ms,
        exact_order=exact_order,
        labels=labels,
        early_when=early_when,
    )
    if not keyed:
        recs = recs.withColumn("key", F.lit(ONE_KEY))
    return sp.track_sessions(
        recs,
        keys=["log_id", "key"],
        order_by=["seq"],
        gap_ms=gap_ms,
        lateness_ms=lateness_ms,
        early=early,
        exact_order=exact_order,
        outputs=outputs,
        line_prefix=line_prefix,
        session_lines=session_lines,
        # Sessions of a log are short, so adding up their records first would cost more than it saves.
        arrival_block=seq_block() if split_simple else None,
        split_simple=split_simple,
    )


def _ts(col: str) -> F.Column:
    return F.timestamp_millis(col)


def log_sessions_late(
    spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS, split_simple: bool = False
) -> DataFrame:
    """Keyed sessions, each emitted once when it closes; too-late records dropped.

    ``split_simple`` answers batch sessions the watermark cannot split in
    Spark and runs only the others through the state machine; it pays off
    when the state machine dominates (very large keys), not on small tables.
    """
    rows = _run(spark, tables_dir, keyed=True, gap_ms=gap_ms, outputs=[sp.SESSIONS],
                exact_order=False, split_simple=split_simple)
    return rows.where(F.col("out") == sp.SESSIONS).select(
        "log_id",
        "key",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "n_rows",
    )


def log_dropped_records(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """The records the late-session job drops: its side output."""
    rows = _run(spark, tables_dir, keyed=True, gap_ms=gap_ms, outputs=[sp.DROPS],
                exact_order=False)
    return rows.where(F.col("out") == sp.DROPS).select(
        "log_id", "seq", "key", _ts("ts_ms").alias("ts"), _ts("wm_ms").alias("wm_ts")
    )


def session_members(
    spark: SparkSession, tables_dir: str, *, keyed: bool, gap_ms: int, split_simple: bool = False
) -> DataFrame:
    """One row per (member, closed session) of the late-session job."""
    rows = _run(spark, tables_dir, keyed=keyed, gap_ms=gap_ms, outputs=[sp.MEMBERS],
                exact_order=False, labels=True, split_simple=split_simple)
    return rows.where(F.col("out") == sp.MEMBERS)


def log_session_members(
    spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS
) -> DataFrame:
    """Members of every closed keyed session, in arrival order."""
    members = session_members(spark, tables_dir, keyed=True, gap_ms=gap_ms).withColumn(
        "ts", _ts("ts_ms")
    )
    return (
        members.groupBy("log_id", "key", "window_start_ms", "window_end_ms")
        .agg(sorted_members(["seq"], ["seq", "value", "ts", "last"]).alias("members"))
        .select(
            "log_id",
            "key",
            _ts("window_start_ms").alias("window_start"),
            _ts("window_end_ms").alias("window_end"),
            "members",
            F.size("members").cast("bigint").alias("n_members"),
        )
    )


def _panes(rows: DataFrame, keys: list[str]) -> DataFrame:
    return sp.number_panes(materialize(rows.where(F.col("out") == sp.PANES)), keys)


def log_sessions_allowed_lateness(
    spark: SparkSession,
    tables_dir: str,
    gap_ms: int = KEYED_GAP_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Keyed sessions kept past their end: on-time panes, then a late pane per late record."""
    rows = _run(spark, tables_dir, keyed=True, gap_ms=gap_ms, outputs=[sp.PANES],
                lateness_ms=lateness_ms)
    return _panes(rows, ["log_id", "key"]).select(
        "log_id",
        "key",
        "pane_no",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "pane",
        "n_rows",
        "n_new",
    )


def early_panes(
    spark: SparkSession,
    tables_dir: str,
    *,
    keyed: bool = True,
    gap_ms: int = KEYED_GAP_MS,
    lateness_ms: int = 0,
    lines: bool = False,
    early_when: F.Column | None = None,
) -> DataFrame:
    """Panes of the early-result session job with ``pane_no`` per key (or per log).

    ``early_when`` replaces the ``last`` flag as the completion predicate.
    """
    rows = _run(
        spark,
        tables_dir,
        keyed=keyed,
        gap_ms=gap_ms,
        outputs=[sp.PANES],
        lateness_ms=lateness_ms,
        early=True,
        labels=lines,
        line_prefix=EARLY_LINE_PREFIX if lines else None,
        early_when=early_when,
    )
    return _panes(rows, ["log_id", "key"])


def _pane_columns(keyed: bool = True, fire_ts: bool = True) -> list:
    cols = ["log_id"] + (["key"] if keyed else []) + [
        "pane_no",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "pane",
    ]
    if fire_ts:
        cols.append(_ts("fire_ts_ms").alias("fire_ts"))
    return cols + ["n_rows", "n_new"]


@tables.written
def log_early_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """Keyed sessions with early panes at flagged records' times, then only on change."""
    return early_panes(spark, tables_dir, gap_ms=gap_ms).select(*_pane_columns())


def log_early_sessions_allowed_lateness(
    spark: SparkSession,
    tables_dir: str,
    gap_ms: int = KEYED_GAP_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Early-result sessions that also accept late records for ``lateness_ms``."""
    return early_panes(spark, tables_dir, gap_ms=gap_ms, lateness_ms=lateness_ms).select(
        *_pane_columns()
    )


def log_early_pane_lines(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """Every keyed early-result pane as its printed summary line."""
    panes = early_panes(spark, tables_dir, gap_ms=gap_ms, lines=True)
    return panes.select("log_id", "key", "pane_no", _ts("fire_ts_ms").alias("fire_ts"), "pane", "line")


@tables.written
def log_global_early_sessions(
    spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS
) -> DataFrame:
    """The early-result job as written: all records of a log under one constant key."""
    panes = early_panes(spark, tables_dir, keyed=False, gap_ms=gap_ms, lines=True)
    return panes.select(*_pane_columns(keyed=False), "line")


def log_pane_counts(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """Per log and key: early and on-time panes, kept and dropped records, closed sessions."""
    rows = _run(
        spark, tables_dir, keyed=True, gap_ms=gap_ms,
        outputs=[sp.PANES, sp.SESSIONS, sp.DROPS], early=True,
    )
    out = F.col("out")
    return rows.groupBy("log_id", "key").agg(
        F.count(F.when((out == sp.PANES) & (F.col("pane") == "early"), 1)).alias("n_early"),
        F.count(F.when((out == sp.PANES) & (F.col("pane") == "on_time"), 1)).alias("n_on_time"),
        F.coalesce(F.sum(F.when(out == sp.SESSIONS, F.col("n_rows"))), F.lit(0))
        .cast("bigint")
        .alias("n_kept"),
        F.count(F.when(out == sp.DROPS, 1)).alias("n_dropped"),
        F.count(F.when(out == sp.SESSIONS, 1)).alias("n_sessions"),
    )


def log_early_vs_final(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """Sessions that gave an early result: rows in the first early pane against rows at close."""
    rows = _run(spark, tables_dir, keyed=True, gap_ms=gap_ms, outputs=[sp.SESSIONS], early=True)
    return rows.where((F.col("out") == sp.SESSIONS) & F.col("first_fire_ms").isNotNull()).select(
        "log_id",
        "key",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        _ts("first_fire_ms").alias("first_fire_ts"),
        "rows_first",
        F.col("n_rows").alias("rows_final"),
        "n_panes",
    )


def log_request_delay(spark: SparkSession, tables_dir: str, gap_ms: int = KEYED_GAP_MS) -> DataFrame:
    """How long each flagged record's request for an early result waited, and what came of it.

    The state machine says which clock rise answered a request. That rise
    belongs to one marker of the log, so the markers in between follow from
    running counts of markers along the log.
    """
    elements = distinct_elements(raw_log(spark, tables_dir)).withColumn("wm_us", F.unix_micros("wm_ts"))
    is_marker = F.col("wm_us").isNotNull().cast("bigint")
    clocked = log_clock(elements.select("log_id", "seq", "wm_us")).withColumn("_blk", seq_block())
    along = dict(partition_by=["log_id"], block="_blk", order_by=["seq"], value=is_marker, how="sum")
    counted = materialize(running(running(clocked, **along, inclusive=True, name="markers"), **along, reverse=True, name="left"))
    at_record = counted.select("log_id", "seq", "markers", "left")
    at_rise = counted.where("rise_ms is not null").select(
        "log_id", F.col("rise_ms").alias("w_emit"), F.col("markers").alias("fired_at")
    )
    rows = _run(spark, tables_dir, keyed=True, gap_ms=gap_ms, outputs=[sp.REQUESTS], early=True)
    requests = rows.where(F.col("out") == sp.REQUESTS).join(at_record, ["log_id", "seq"]).join(at_rise, ["log_id", "w_emit"], "left")
    waited = F.when(F.col("pane") != "dropped", F.coalesce(F.col("fired_at") - F.col("markers"), F.col("left")))
    return requests.select(
        "log_id",
        "seq",
        "key",
        _ts("ts_ms").alias("ts"),
        _ts("wm_ms").alias("wm_ts"),
        F.col("pane").alias("outcome"),
        _ts("w_emit").alias("fired_wm"),
        waited.alias("waited_markers"),
        (F.col("w_emit") - F.col("wm_ms")).alias("waited_ms"),
    )


@tables.written
def log_global_sessions(
    spark: SparkSession, tables_dir: str, gap_ms: int = GLOBAL_GAP_MS, split_simple: bool = False
) -> DataFrame:
    """Non-keyed sessions per log under its watermarks, printed with their members."""
    rows = _run(
        spark, tables_dir, keyed=False, gap_ms=gap_ms, outputs=[sp.SESSIONS],
        exact_order=False, labels=True, session_lines=True, split_simple=split_simple,
    )
    return rows.where(F.col("out") == sp.SESSIONS).select(
        "log_id",
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "n_rows",
        "line",
    )


def log_session_splits(spark: SparkSession, tables_dir: str, gap_ms: int = GLOBAL_GAP_MS) -> DataFrame:
    """Sessions of the backfill that the live job splits, shortens or loses because records came late.

    The live job works within batch sessions, so each of its sessions and
    dropped records names the one it belongs to.
    """
    rows = _run(spark, tables_dir, keyed=False, gap_ms=gap_ms, outputs=[sp.SESSIONS, sp.DROPS], exact_order=False)
    is_live = F.col("out") == sp.SESSIONS
    sessions = rows.groupBy("log_id", "batch_start_ms").agg(
        F.max(F.when(is_live, F.col("window_end_ms")).otherwise(F.col("ts_ms") + gap_ms)).alias("end_ms"),
        F.sum(F.when(is_live, F.col("n_rows")).otherwise(1)).alias("n_rows"),
        F.count(F.when(is_live, 1)).alias("n_live"),
        F.count(F.when(~is_live, 1)).alias("n_dropped"),
    )
    return sessions.where("n_live <> 1 or n_dropped > 0").select(
        "log_id", _ts("batch_start_ms").alias("window_start"), _ts("end_ms").alias("window_end"), "n_rows", "n_live", "n_dropped"
    )


def session_line(windows: "pd.DataFrame") -> "pd.DataFrame":
    """Window function of the session job: bounds and member labels, batched.

    Gets many whole windows, each window's members together in arrival
    order, and prints one line per window.
    """
    import pandas as pd

    keys = ["log_id", "window_start_ms", "window_end_ms"]
    grouped = windows.groupby(keys, sort=False)
    out = grouped.agg(n_members=("seq", "size"), labels=("line", ", ".join)).reset_index()
    text = (
        "TimeWindow{start=" + out["window_start_ms"].astype(str) + ", end="
        + out["window_end_ms"].astype(str) + "} : " + out["labels"]
    )
    return pd.DataFrame(
        {
            "log_id": out["log_id"],
            "window_start": out["window_start_ms"],
            "window_end": out["window_end_ms"],
            "n_members": out["n_members"].astype("int64"),
            "line": text,
        }
    )


SESSION_LINE_SCHEMA = (
    "log_id bigint, window_start bigint, window_end bigint, n_members bigint, line string"
)


def log_window_apply(
    spark: SparkSession,
    tables_dir: str,
    func=session_line,
    schema: str = SESSION_LINE_SCHEMA,
    gap_ms: int = GLOBAL_GAP_MS,
    batched: bool = True,
) -> DataFrame:
    """Run a user function over each non-keyed session of a log with its kept members.

    Sessions follow the watermark rules of ``log_global_sessions``. The
    function sees the log, the bounds (ms) and every kept member
    (seq, value, ts_ms, last, and its label in ``line``) in arrival order,
    and may return any number of rows. The default prints the session line.
    """
    from eventide.operators.windows import apply_to_windows

    members = session_members(spark, tables_dir, keyed=False, gap_ms=gap_ms).select(
        "log_id", "window_start_ms", "window_end_ms", "seq", "value", "ts_ms", "last", "line"
    )
    return apply_to_windows(
        members,
        ["log_id", "window_start_ms", "window_end_ms"],
        ["seq"],
        func,
        schema,
        batched=batched,
    )


def log_panes_merge(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, gap_ms: int = KEYED_GAP_MS
) -> DataFrame:
    """Write early-result panes into a pane table, replacing each input log's panes.

    Panes of logs absent from the input stay; a log in the input keeps
    exactly its recomputed panes, even if there are none, so reruns never
    duplicate rows. Without ``table_path`` a new table is written.
    """
    panes = early_panes(spark, tables_dir, gap_ms=gap_ms).select(*_pane_columns())
    logs = raw_log(spark, tables_dir).select("log_id")
    return tables.replace_groups(panes, table_path or tables.fresh_path(spark, "log_panes"), logs)
