"""Sessions that stay open from one micro-batch to the next.

The records of a micro-batch and the sessions still open before it are divided
into groups that touch in time. Sessions only merge if they touch, so each
group is on its own, and a busy key is spread over as many tasks as it has
groups. Tasks walk their sorted rows and hold only the open sessions of one
group in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.gap_sessions import assign_sessions
from eventide.operators.session_engine import NEVER, NO_WM, Record, Session, SessionTracker
from eventide.session import materialize

RESULT = (
    "out string, window_start_ms bigint, window_end_ms bigint, pane string, fire_ts_ms bigint, n_rows bigint, "
    "n_new bigint, units bigint, w_emit bigint, phase int, order_t bigint, line string"
)
# What else an open session keeps: rows already shown, the clock when its deadline was set, its pending requests
# (their times, the clock and the record when they were made) and, if lines are printed, its members.
STATE = (
    "shown bigint, deadline_wm bigint, asked_for array<bigint>, asked_at array<bigint>, asked_by array<bigint>, "
    "member_seqs array<bigint>, member_labels array<string>"
)
FIELDS = [field.split() for field in f"{RESULT}, {STATE}".split(", ")]
NAMES = [name for name, _ in FIELDS]
ARROW = {
    "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}
STATE_NAMES = NAMES[-len(STATE.split(", ")) :]
NO_STATE = (None,) * len(STATE_NAMES)


def _values(column: pa.Array) -> list:
    """The Python values of a column; most have either no nulls or nothing else."""
    if column.null_count == len(column):
        return [None] * len(column)
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def _state(s: Session) -> tuple:
    """The columns ``STATE`` of an open session."""
    members = [(seq, label) for seq, (label,) in s.members]
    _fires, *asked = zip(*s.requests) if s.requests else [()] * 4
    columns = [*asked, *(zip(*members) if members else [(), ()])]
    return s.shown, None if s.deadline is None else s.deadline[1], *map(list, columns)


def _session(start: int, end: int, count: int, total: int, state: tuple) -> Session:
    shown, deadline_wm, asked_for, asked_at, asked_by, seqs, labels = state
    requests = [(NEVER, *map(int, asked)) for asked in zip(asked_for, asked_at, asked_by)]
    members = [(int(seq), (label,)) for seq, label in zip(seqs, labels)]
    deadline = None if deadline_wm is None else (NEVER, deadline_wm)
    return Session(start, end, NEVER, count, shown, total, requests, deadline, members)


def _merge_runs(rows: DataFrame, group: Sequence[str], order_by: Sequence[str], gap_ms: int) -> DataFrame:
    """Add up runs of records that only extend one open session, and number what is left in ``_run``.

    Let ``hi`` be the greatest time so far in the group. While the clock has not
    passed the end of the session that holds it, a record at most one gap later
    joins that session and touches no other. So does one at most one gap
    earlier, if the clock has come to ``hi``: all earlier sessions are then closed.
    """
    order = Window.partitionBy(*group).orderBy("_new", *order_by)
    hi = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1)) - gap_ms
    ts, wm, hi_before = F.col("ts_ms"), F.col("wm_ms"), F.col("_hi")
    is_open = F.col("_new") & (wm < hi_before + gap_ms - 1) & (ts <= hi_before + gap_ms)
    kind = F.when(is_open & (wm >= hi_before - 1) & (ts >= hi_before - gap_ms), 2).when(is_open & (ts >= hi_before), 1).otherwise(0)
    marked = rows.withColumn("_hi", hi).withColumn("_kind", kind)
    starts = (F.col("_kind") == 0) | (F.col("_kind") != F.lag("_kind", 1, 0).over(order))
    counted = F.sum(F.col("_starts").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        marked.withColumn("_starts", starts).withColumn("_run", counted)
        .groupBy(*group, "_new", "_run")
        .agg(
            *[F.min(c).alias(c) for c in ("seq", "ts_ms", "wm_ms", "clock_ms")], F.max("_end").alias("_end"),
            F.sum(F.when(F.col("_new"), 1).otherwise(F.col("n_rows"))).alias("n_rows"), F.sum("units").alias("units"),
        )
    )


def add_records(
    arrived: DataFrame,
    still_open: DataFrame,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap_ms: int,
    block_ms: int,
    lateness_ms: int = 0,
    early: bool = False,
    lines: bool = False,
    pane_prefix: str | None = None,
    panes: bool = True,
) -> DataFrame:
    """Rows of kind ``pane`` or ``session`` (closed), ``open`` and ``late`` (a dropped record).

    ``arrived`` has the keys, the arrival order, ``seq``, ``ts_ms``, ``wm_ms``
    (the clock at the record), ``clock_ms`` (the clock after the batch),
    ``last``, ``units`` and ``label``. ``still_open`` has the keys,
    ``clock_ms`` and the columns of an ``open`` row; without those of
    ``STATE`` its bounds, ``n_rows`` and ``units`` are the whole session. With
    ``lines`` closed sessions list their members, and with ``pane_prefix``
    panes list those so far. Without ``panes`` there is a row for each closed
    session instead, and Spark adds up runs of records that came in order before
    the walk.
    """
    in_runs = not (panes or early or lateness_ms or lines)
    group = [*keys, "_group"]
    new = arrived.withColumns({"_new": F.lit(True), "_end": F.col("ts_ms") + gap_ms})
    state = [] if in_runs else [c for c in STATE_NAMES if c in still_open.columns]
    old = still_open.select(
        *keys, "clock_ms", "n_rows", "units", *state, F.col("window_start_ms").alias("ts_ms"),
        F.col("window_end_ms").alias("_end"), F.lit(False).alias("_new"),
    )
    both = new.unionByName(old, allowMissingColumns=True)
    if not state:
        both = both.withColumns({name: F.lit(None).cast(kind) for name, kind in FIELDS[-len(STATE_NAMES) :]})
    unset = {"seq": 0, "n_rows": 0, "units": 0, "wm_ms": NO_WM, "clock_ms": NO_WM}
    both = materialize(both.withColumns({c: F.coalesce(c, F.lit(v).cast("bigint")) for c, v in unset.items()}))
    grouped = assign_sessions(
        both, keys=keys, ts_ms="ts_ms", gap_ms=gap_ms, block_ms=block_ms, tiebreak=["_new", *order_by],
        reach=F.col("_end"), name="_group",
    )
    columns = [*group, "_new", "seq", "ts_ms", "_end", "wm_ms", "clock_ms", "last", "n_rows", "units", "label", *STATE_NAMES]
    rows = grouped.select(*columns, *[c for c in order_by if c not in columns]).repartition(*group)
    if in_runs:
        rows = _merge_runs(rows, group, order_by, gap_ms).withColumns({c: F.lit(None) for c in ("last", "label", *STATE_NAMES)})
    order = ["_run"] if in_runs else ["_new", *order_by]

    def results(tracker: SessionTracker, key: tuple) -> Iterator[tuple]:
        for p in tracker.panes if panes else []:
            yield (*key, "pane", p.start, p.end, p.kind, p.fire_ts, p.n_rows, p.n_new, None, p.w_emit, p.phase, p.order_t, p.line, *NO_STATE)
        for kind, sessions in (("session", [] if panes else tracker.closed), ("open", tracker.open)):
            for s in sessions:
                s.members.sort()
                s.panes.clear()
                line = tracker.session_line(s) if lines and kind == "session" else None
                state = _state(s) if kind == "open" else NO_STATE
                yield (*key, kind, s.start, s.end, None, None, s.count, None, s.total, None, None, None, line, *state)
        for r in tracker.dropped:
            yield (*key, "late", r.ts, r.ts + gap_ms, None, None, 1, None, r.amount, None, None, r.seq, None, *NO_STATE)

    kinds = [ARROW[both.schema[k].dataType.simpleString()] for k in keys] + [ARROW[kind] for _name, kind in FIELDS]

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], [*keys, *NAMES])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker, current, clock, out = None, None, NO_WM, []
        for batch in batches:
            for row in zip(*(_values(batch.column(c)) for c in columns)):
                place, (is_new, seq, ts, end, wm, now, last, count, units, label, *state) = row[: len(group)], row[len(group) :]
                if place != current:
                    if tracker is not None:
                        tracker.advance(clock)
                        out.extend(results(tracker, current[:-1]))
                    tracker = SessionTracker(gap_ms, lateness_ms, early, False, lines, pane_prefix)
                    current, clock = place, now
                if is_new:
                    run = {"count": count, "until": end - gap_ms} if in_runs else {}
                    tracker.add(Record(seq, ts, last is True, wm, payload=(label,), amount=units, **run))
                elif state[2] is None:
                    tracker.open.append(Session(ts, end, NEVER, count=count, total=units, deadline=(NEVER, NO_WM)))
                else:
                    tracker.open.append(_session(ts, end, count, units, tuple(state)))
                if len(out) >= 10_000:
                    yield frame(out)
                    out = []
        if tracker is not None:
            tracker.advance(clock)
            out.extend(results(tracker, current[:-1]))
        if out:
            yield frame(out)

    schema = ", ".join([*(f"{k} {both.schema[k].dataType.simpleString()}" for k in keys), RESULT, STATE])
    return rows.sortWithinPartitions(*group, *order).mapInArrow(walk, schema)
