"""Brute-force session windows: replay one whole log element by element.

Independent of the library's state machine: a single loop over the log in
arrival order keeps every key's sessions, one timer queue for the log, and
fires due timers whenever a marker raises the watermark, in time order.
Slow and single-threaded on purpose; tests compare the distributed jobs
with it on small tables.
"""

from __future__ import annotations

import heapq
import itertools
import math

import pandas as pd

INF = float("inf")


def _label(value, ts, last):
    shown = "null" if value is None else value
    return f"MyRecord({shown},{ts},last=true)" if last else f"MyRecord({shown},{ts})"


def _isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def elements_from_raw(raw: pd.DataFrame) -> pd.DataFrame:
    """Distinct elements with ``ts_ms`` and ``wm_ms`` (whole ms)."""
    e = raw.drop_duplicates(["log_id", "seq"]).copy()

    def ms(col):
        out = []
        for v in e[col]:
            out.append(None if _isnull(v) else int(pd.Timestamp(v).value // 1_000_000))
        return out

    e["ts_ms"] = pd.array(ms("ts"), dtype="object")
    e["wm_ms"] = pd.array(ms("wm_ts"), dtype="object")
    return e.sort_values(["log_id", "seq"]).reset_index(drop=True)


class _Sess:
    _ids = itertools.count()

    def __init__(self, start, end):
        self.id = next(self._ids)
        self.start, self.end = start, end
        self.count = self.shown = 0
        self.members = []  # (seq, label, value, ts, last)
        self.requests = set()
        self.asked = []  # (t, seq, key, watermark, markers so far) of flagged records
        self.panes = []
        self.alive = True
        self.deadline_armed = False


def replay_log(elems: pd.DataFrame, *, gap, lateness=0, early=False, keyed=True):
    """Replay one log; returns panes, closed sessions, drops and answered requests as lists of dicts."""
    wm = -INF
    sessions = {}  # key -> list of open _Sess
    timers = []  # (time, start, tiebreak, key, sess, kind)
    tie = itertools.count()
    panes, closed, drops, answers = [], [], [], []
    pane_no = {}
    n_markers = 0

    def answer(asked, outcome, fired, waited):
        t, seq, key, seen, _markers = asked
        answers.append(dict(seq=seq, key=key, ts=t, wm=seen, outcome=outcome, fired_wm=fired, waited_markers=waited))

    def fire(key, s, kind, fire_ts):
        new = s.count - s.shown
        if new <= 0:
            return False
        s.shown = s.count
        pane_no[key] = pane_no.get(key, 0) + 1
        labels = ", ".join(m[1] for m in sorted(s.members))
        p = dict(key=key, pane_no=pane_no[key], window_start=s.start, window_end=s.end,
                 pane=kind, fire_ts=fire_ts, n_rows=s.count, n_new=new,
                 line=f"[apply] TimeWindow{{start={s.start}, end={s.end}}} : {labels}")
        panes.append(p)
        s.panes.append(p)
        return True

    def close(key, s):
        s.alive = False
        sessions[key].remove(s)
        closed.append(dict(key=key, window_start=s.start, window_end=s.end, n_rows=s.count,
                           members=sorted(s.members), panes=list(s.panes)))

    def push(t, key, s, kind):
        heapq.heappush(timers, (t, s.start, next(tie), key, s, kind))

    def advance(new_wm):
        nonlocal wm
        if new_wm <= wm:
            return
        wm = new_wm
        while timers and timers[0][0] <= wm:
            t, _start, _tb, key, s, kind = heapq.heappop(timers)
            if not s.alive:
                continue
            if kind == "deadline":
                if t != s.end - 1 or not s.deadline_armed:
                    continue
                s.deadline_armed = False
                fire(key, s, "on_time", t)
                if lateness == 0:
                    close(key, s)
                else:
                    push(s.end - 1 + lateness, key, s, "cleanup")
            elif kind == "cleanup":
                if t == s.end - 1 + lateness:
                    close(key, s)
            else:
                if t not in s.requests:
                    continue
                s.requests.discard(t)
                if t < s.end - 1:
                    outcome = "early" if fire(key, s, "early", t) else "unchanged"
                    for a in [a for a in s.asked if a[0] == t]:
                        s.asked.remove(a)
                        answer(a, outcome, None if wm == INF else wm, n_markers - a[4])

    for row in elems.itertuples(index=False):
        if not _isnull(row.wm_ms):
            n_markers += 1
            advance(int(row.wm_ms))
            continue
        if _isnull(row.ts_ms):
            continue
        key = int(row.key) if keyed else 0
        t = int(row.ts_ms)
        last = bool(row.last) if not _isnull(row.last) else False
        value = None if _isnull(row.value) else row.value
        open_ = sessions.setdefault(key, [])
        touching = [s for s in open_ if s.start <= t + gap and t <= s.end]
        start = min([t] + [s.start for s in touching])
        end = max([t + gap] + [s.end for s in touching])
        if end - 1 + lateness <= wm:
            drops.append(dict(key=int(row.key), seq=int(row.seq), ts=t,
                              wm=None if wm == -INF else int(wm)))
            if early and last:
                answer((t, int(row.seq), int(row.key), int(wm), n_markers), "dropped", None, None)
            continue
        if touching:
            m = touching[0]
            changed = len(touching) > 1 or (m.start, m.end) != (start, end)
            for o in touching[1:]:
                m.count += o.count
                m.shown += o.shown
                m.members += o.members
                m.requests |= o.requests
                m.asked += o.asked
                m.panes += o.panes
                o.alive = False
                open_.remove(o)
        else:
            m = _Sess(start, end)
            open_.append(m)
            changed = True
        m.start, m.end = start, end
        m.count += 1
        m.members.append((int(row.seq), _label(value, t, last), value, t, last))
        if m.end - 1 <= wm:
            fire(key, m, "late", wm)
            m.deadline_armed = False
            if lateness:
                push(m.end - 1 + lateness, key, m, "cleanup")
            continue
        if early and last:
            m.requests.add(t)
            m.asked.append((t, int(row.seq), int(row.key), None if wm == -INF else int(wm), n_markers))
            push(t, key, m, "request")
        if changed or not m.deadline_armed:
            m.deadline_armed = True
            push(m.end - 1, key, m, "deadline")
            for r in m.requests:
                push(r, key, m, "request")
    advance(INF)
    for key in list(sessions):
        for s in list(sessions[key]):
            close(key, s)
    return panes, closed, drops, answers


def replay_all(raw: pd.DataFrame, **kw):
    """Replay every log of a raw arrival-log frame."""
    elems = elements_from_raw(raw)
    out = {"panes": [], "sessions": [], "drops": [], "requests": []}
    for log_id, log in elems.groupby("log_id", sort=True):
        for name, rows in zip(out, replay_log(log, **kw)):
            for r in rows:
                r["log_id"] = log_id
                out[name].append(r)
    return out
