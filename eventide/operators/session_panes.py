"""Run the session state machine on Spark and number the panes it emits.

Records are grouped by their key and by their batch session (the session
they would form with every record and no watermark). Merging only joins
intervals that touch, so under any watermark a record only ever meets
records of its own batch session: the groups are independent, and a key
that is hot is split into its many batch sessions instead of one task.

Inside a group the rows must be seen in arrival order. They are hash
partitioned by group and sorted by (group, arrival); ``mapInPandas`` then
walks each partition's sorted Arrow batches, running one state machine per
group in turn, so many small groups share one Python call and memory holds
only the open sessions, never a whole group. The order is checked while
reading.

Panes are numbered per key by their emission key ``(w_emit, phase, t)``
with a blocked running count, so numbering never sorts a whole key in one
task either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.labels import window_text
from eventide.operators.gap_sessions import assign_sessions
from eventide.operators.scans import rank_in_order, running_many
from eventide.operators.session_engine import NEVER, NO_WM, Record, SessionTracker
from eventide.session import materialize

PANES = "pane"
SESSIONS = "session"
DROPS = "drop"
MEMBERS = "member"
REQUESTS = "request"

_OUT_FIELDS = [
    ("out", "string"),
    ("window_start_ms", "bigint"),
    ("window_end_ms", "bigint"),
    ("pane", "string"),
    ("fire_ts_ms", "bigint"),
    ("n_rows", "bigint"),
    ("n_new", "bigint"),
    ("w_emit", "bigint"),
    ("phase", "int"),
    ("order_t", "bigint"),
    ("line", "string"),
    ("seq", "bigint"),
    ("ts_ms", "bigint"),
    ("value", "string"),
    ("last", "boolean"),
    ("wm_ms", "bigint"),
    ("first_fire_ms", "bigint"),
    ("rows_first", "bigint"),
    ("n_panes", "bigint"),
    ("total", "double"),
    ("batch_start_ms", "bigint"),  # start of the batch session that holds the row
]
_INT_FIELDS = {name for name, kind in _OUT_FIELDS if kind in ("bigint", "int")}
# Sessions of a key are split into batch sessions computed in blocks of this width.
COMPONENT_BLOCK_MS = 1_000
# Summed amounts are carried as integers of this many units per 1.0 (six decimals).
AMOUNT_UNITS = 1_000_000


def _frame(rows: dict) -> pd.DataFrame:
    pdf = pd.DataFrame(rows)
    for name in _INT_FIELDS:
        pdf[name] = pdf[name].astype("Int64")
    return pdf


def track_sessions(
    recs: DataFrame,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap_ms: int,
    seq_col: str = "seq",
    amount_col: str | None = None,
    lateness_ms: int = 0,
    early: bool = False,
    exact_order: bool = True,
    outputs: Sequence[str] = (PANES,),
    line_prefix: str | None = None,
    session_lines: bool = False,
    component_block_ms: int = COMPONENT_BLOCK_MS,
    arrival_block: F.Column | None = None,
    split_simple: bool = False,
) -> DataFrame:
    """Sessions under the watermark each record saw, as rows of kind ``outputs``.

    ``recs`` needs ``keys``, ``order_by`` (arrival order, unique within a
    key), ``seq_col`` (a unique id along that order, used in the output),
    ``ts_ms``, ``wm_ms`` and, for ``early``, ``last``. With ``amount_col``
    each session also reports the exact sum of that column. With
    ``exact_order`` it also needs ``next_rise_ms``, ``rise_at_ts`` and
    ``rise_at_end`` (see ``log_rise_facts``). A ``label`` column feeds pane
    and session lines.

    With ``arrival_block`` (a block number that grows along arrival order)
    and a job that only asks for sessions and dropped records, runs of records
    that can only extend one open session are added up by Spark first (see
    ``merge_runs``). The state machine then sees little more than the records
    that came out of order, even of a session that never ends. With
    ``split_simple`` batch sessions that the watermark cannot split are
    answered without it altogether (see ``simple_sessions``).
    """
    key_names = list(keys)
    wanted = set(outputs)
    with_members = MEMBERS in wanted or session_lines or line_prefix is not None
    used = {*key_names, *order_by, seq_col, "ts_ms", "wm_ms"} | ({amount_col} if amount_col else set())
    if exact_order:
        used |= {"next_rise_ms", "rise_at_ts", "rise_at_end"}
    if early or with_members:
        used.add("last")
    if with_members:
        used.add("label")
    if MEMBERS in wanted:
        used.add("value")
    if arrival_block is not None:
        recs, arrival_block = recs.withColumn("_ablk", arrival_block), F.col("_ablk")
        used.add("_ablk")
    grouped = assign_sessions(
        recs.select(*[c for c in recs.columns if c in used]),
        keys=key_names,
        ts_ms="ts_ms",
        gap_ms=gap_ms,
        block_ms=component_block_ms,
        tiebreak=list(order_by),
        name="_comp",
    )
    group_cols = [*key_names, "_comp"]
    schema = ", ".join(
        [f"{k} {recs.schema[k].dataType.simpleString()}" for k in key_names]
        + [f"{n} {t}" for n, t in _OUT_FIELDS]
    )

    def new_tracker() -> SessionTracker:
        return SessionTracker(
            gap_ms,
            lateness=lateness_ms,
            early=early,
            exact_order=exact_order,
            keep_members=with_members,
            line_prefix=line_prefix,
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Walk one partition's groups in (group, arrival) order."""
        tracker = None
        current = None
        previous = None
        for pdf in batches:
            out = {n: [] for n in [*key_names, *[f for f, _ in _OUT_FIELDS]]}
            groups = list(zip(*[pdf[c].tolist() for c in group_cols]))
            order = list(zip(*[pdf[c].tolist() for c in order_by]))
            seqs = pdf[seq_col].astype("int64").tolist()
            merged = "_units" in pdf
            amounts = (
                pdf["_units"].tolist() if merged
                else [round(v * AMOUNT_UNITS) for v in pdf[amount_col].tolist()] if amount_col else None
            )
            counts = pdf["_count"].tolist() if merged else None
            until = pdf["_until"].tolist() if merged else None
            ts = pdf["ts_ms"].astype("int64").tolist()
            wm = pdf["wm_ms"].fillna(NO_WM).astype("int64").tolist()
            flags = (
                pdf["last"].fillna(False).astype(bool).tolist() if "last" in pdf
                else [False] * len(pdf)
            )
            if exact_order:
                nr = pdf["next_rise_ms"].fillna(NEVER).astype("int64").tolist()
                r_ts = pdf["rise_at_ts"].fillna(NEVER).astype("int64").tolist()
                r_end = pdf["rise_at_end"].fillna(NEVER).astype("int64").tolist()
            labels = pdf["label"].tolist() if "label" in pdf else None
            values = pdf["value"].tolist() if "value" in pdf else None
            for i in range(len(order)):
                if groups[i] != current:
                    if tracker is not None:
                        tracker.finish()
                        drain(tracker, current, out)
                    tracker, current, previous = new_tracker(), groups[i], None
                if previous is not None and order[i] <= previous:
                    raise RuntimeError("session input lost its arrival order")
                previous = order[i]
                flag = flags[i]
                payload = ()
                if with_members:
                    payload = (
                        labels[i] if labels else None,
                        values[i] if values else None,
                        ts[i],
                        flag,
                    )
                tracker.add(
                    Record(
                        seqs[i],
                        ts[i],
                        flag,
                        wm[i],
                        nr[i] if exact_order else NEVER,
                        r_ts[i] if exact_order else NEVER,
                        r_end[i] if exact_order else NEVER,
                        payload,
                        amounts[i] if amounts else 0,
                        counts[i] if merged else 1,
                        until[i] if merged else None,
                    )
                )
            if tracker is not None:
                drain(tracker, current, out)
            if out["out"]:
                yield _frame(out)
        if tracker is not None:
            tracker.finish()
            out = {n: [] for n in [*key_names, *[f for f, _ in _OUT_FIELDS]]}
            drain(tracker, current, out)
            if out["out"]:
                yield _frame(out)

    def drain(tracker: SessionTracker, group: tuple, rows: dict) -> None:
        def put(**kw):
            for n, _ in _OUT_FIELDS[:-1]:
                rows[n].append(kw.get(n))
            for n, v in zip([*key_names, "batch_start_ms"], group):
                rows[n].append(v)

        if PANES in wanted:
            for p in tracker.panes:
                put(out=PANES, window_start_ms=p.start, window_end_ms=p.end, pane=p.kind,
                    fire_ts_ms=p.fire_ts, n_rows=p.n_rows, n_new=p.n_new, w_emit=p.w_emit,
                    phase=p.phase, order_t=p.order_t, line=p.line)
        tracker.panes.clear()
        if DROPS in wanted:
            for r in tracker.dropped:
                put(out=DROPS, seq=r.seq, ts_ms=r.ts, wm_ms=None if r.wm == NO_WM else r.wm)
        tracker.dropped.clear()
        if REQUESTS in wanted:
            for a in tracker.answers:
                put(out=REQUESTS, seq=a.seq, ts_ms=a.ts, wm_ms=None if a.wm == NO_WM else a.wm, pane=a.outcome,
                    w_emit=None if a.w_fire == NEVER else a.w_fire)
        tracker.answers.clear()
        for s in tracker.closed:
            if SESSIONS in wanted:
                early_panes = [p for p in s.panes if p.kind == "early"]
                first = min(early_panes, key=lambda p: (p.w_emit, p.phase, p.order_t, p.start),
                            default=None)
                put(out=SESSIONS, window_start_ms=s.start, window_end_ms=s.end, n_rows=s.count,
                    line=tracker.session_line(s) if session_lines else None,
                    first_fire_ms=first.fire_ts if first else None,
                    rows_first=first.n_rows if first else None, n_panes=len(s.panes),
                    total=s.total / AMOUNT_UNITS)
            if MEMBERS in wanted:
                for seq, (label, value, ts_ms, last) in s.members:
                    put(out=MEMBERS, window_start_ms=s.start, window_end_ms=s.end, seq=seq,
                        ts_ms=ts_ms, value=value, last=last, line=label)
        tracker.closed.clear()

    def engine(rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(*group_cols)
            .sortWithinPartitions(*group_cols, *order_by)
            .mapInPandas(run, schema)
        )

    if arrival_block is None or early or lateness_ms or exact_order or PANES in wanted:
        return engine(grouped)
    if not split_simple:
        if with_members:
            return engine(grouped)
        return engine(
            merge_runs(
                grouped, keys=key_names, order_by=order_by, gap_ms=gap_ms, arrival_block=arrival_block, seq_col=seq_col, amount_col=amount_col
            )
        )
    marked = simple_sessions(
        grouped, keys=key_names, order_by=order_by, gap_ms=gap_ms, arrival_block=arrival_block
    )
    easy = _simple_rows(
        marked.where(F.col("_simple")), key_names, gap_ms, wanted, seq_col, amount_col,
        session_lines,
    )
    hard = engine(marked.where(~F.col("_simple")).drop("_simple"))
    return hard.unionByName(easy.select(*hard.columns))


def merge_runs(
    grouped: DataFrame,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap_ms: int,
    arrival_block: F.Column,
    seq_col: str,
    amount_col: str | None,
) -> DataFrame:
    """Replace each run of records that only extend one open session by a single row.

    Along arrival order, let ``hi`` be the greatest event time so far in the
    batch session (``_comp``). A record at or after ``hi``, at most one gap
    later, that arrives while ``hi + gap - 1`` is ahead of its watermark joins
    the session of ``hi`` and touches no other. So do all that follow it in
    this way, and nothing else happens in between. Runs end with their
    arrival block, so each block is worked on alone.
    """
    group = [*keys, "_comp"]
    scanned = running_many(
        materialize(grouped.withColumn("_ablk", arrival_block)),
        partition_by=group,
        block="_ablk",
        order_by=list(order_by),
        aggregates=[("ts_ms", "max", "_hi")],
    )
    ts, hi = F.col("ts_ms"), F.col("_hi")
    extends = (ts >= hi) & (ts <= hi + gap_ms) & (F.coalesce("wm_ms", F.lit(NO_WM)) < hi + gap_ms - 1)
    in_block = Window.partitionBy(*group, "_ablk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = scanned.withColumn("_extends", F.coalesce(extends, F.lit(False)))
    marked = marked.withColumn("_run", F.sum((~F.col("_extends")).cast("int")).over(in_block))
    units = F.round(F.col(amount_col) * AMOUNT_UNITS).cast("bigint") if amount_col else F.lit(0).cast("bigint")
    first = list(dict.fromkeys([*order_by, seq_col, "ts_ms", "wm_ms"]))
    return (
        marked.groupBy(*group, "_ablk", "_run", "_extends")
        .agg(
            F.min(F.struct(*first)).alias("_first"), F.max("ts_ms").alias("_until"), F.count("*").alias("_count"), F.sum(units).alias("_units")
        )
        .select(*group, "_first.*", "_until", "_count", "_units")
    )


def simple_sessions(
    grouped: DataFrame,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap_ms: int,
    arrival_block: F.Column,
) -> DataFrame:
    """Mark batch sessions (``_comp``) that come out whole under their watermarks.

    Along arrival order, let ``lo`` and ``hi`` be the least and greatest event
    time of the session's earlier records. If the first record's own
    interval is open on arrival and every later record lies within one gap
    of ``[lo, hi]`` and arrives while ``hi + gap - 1`` is ahead of its
    watermark, then at every arrival the records so far form one open
    session that the new record joins: nothing closes early and nothing is
    dropped, so the answer is the batch session itself.
    """
    group = [*keys, "_comp"]
    scanned = running_many(
        grouped.withColumn("_ablk", arrival_block),
        partition_by=group,
        block="_ablk",
        order_by=list(order_by),
        aggregates=[("ts_ms", "max", "_hi"), ("ts_ms", "min", "_lo")],
    )
    wm = F.coalesce(F.col("wm_ms"), F.lit(NO_WM))
    ts, gap = F.col("ts_ms"), F.lit(gap_ms)
    ok = F.when(F.col("_hi").isNull(), wm < ts + gap - 1).otherwise(
        (ts >= F.col("_lo") - gap) & (ts <= F.col("_hi") + gap) & (wm < F.col("_hi") + gap - 1)
    )
    scanned = materialize(scanned.withColumn("_ok", ok.cast("int")).drop("_hi", "_lo", "_ablk"))
    verdict = scanned.groupBy(*group).agg((F.min("_ok") == 1).alias("_simple"))
    return materialize(scanned.join(verdict, on=group).drop("_ok"))


def _simple_rows(rows, keys, gap_ms, wanted, seq_col, amount_col, session_lines) -> DataFrame:
    """Engine-shaped output rows for sessions that need no state machine."""
    group = [*keys, "_comp"]
    nulls = {name: F.lit(None).cast(kind) for name, kind in _OUT_FIELDS} | {"batch_start_ms": F.col("_comp")}
    total = (
        F.sum(F.col(amount_col).cast("decimal(28,6)")).cast("double") if amount_col
        else F.lit(None).cast("double")
    )
    aggs = [
        F.min("ts_ms").alias("_start"),
        (F.max("ts_ms") + F.lit(gap_ms)).alias("_end"),
        F.count("*").alias("_n"),
        total.alias("_total"),
    ]
    if session_lines:
        members = F.array_sort(F.collect_list(F.struct(F.col(seq_col).alias("s"), F.col("label").alias("l"))))
        aggs.append(F.array_join(F.transform(members, lambda m: m["l"]), ", ").alias("_labels"))
    sessions = rows.groupBy(*group).agg(*aggs)
    parts = []
    if SESSIONS in wanted:
        line = (
            F.concat(window_text(F.col("_start"), F.col("_end")), F.lit(" : "), F.col("_labels"))
            if session_lines else nulls["line"]
        )
        fields = dict(nulls, out=F.lit(SESSIONS), window_start_ms=F.col("_start"),
                      window_end_ms=F.col("_end"), n_rows=F.col("_n"), line=line,
                      n_panes=F.lit(1).cast("bigint"), total=F.col("_total"))
        parts.append(sessions.select(*keys, *[fields[n].alias(n) for n, _ in _OUT_FIELDS]))
    if MEMBERS in wanted:
        bounds = sessions.select(*group, "_start", "_end")
        joined = rows.join(bounds, on=group)
        fields = dict(
            nulls, out=F.lit(MEMBERS), window_start_ms=F.col("_start"), window_end_ms=F.col("_end"),
            seq=F.col(seq_col).cast("bigint"), ts_ms=F.col("ts_ms"),
            value=F.col("value") if "value" in rows.columns else nulls["value"],
            last=F.col("last") if "last" in rows.columns else nulls["last"],
            line=F.col("label") if "label" in rows.columns else nulls["line"],
        )
        parts.append(joined.select(*keys, *[fields[n].alias(n) for n, _ in _OUT_FIELDS]))
    if not parts:
        return rows.limit(0).select(
            *keys, *[nulls[n].alias(n) for n, _ in _OUT_FIELDS]
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def number_panes(panes: DataFrame, keys: Sequence[str], block_ms: int = 1_000) -> DataFrame:
    """Add ``pane_no``: 1, 2, ... in emission order per key."""
    blocked = panes.withColumn("_pblk", F.floor(F.col("w_emit") / F.lit(block_ms)).cast("bigint"))
    return rank_in_order(
        blocked,
        partition_by=list(keys),
        block="_pblk",
        order_by=["w_emit", "phase", "order_t", "window_start_ms"],
        name="pane_no",
    ).drop("_pblk")
