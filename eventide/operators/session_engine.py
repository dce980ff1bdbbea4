"""Session windows under an explicit watermark: the per-key state machine.

This is the part of the session jobs that depends on arrival order, so it
runs record by record inside a task. The records of one group arrive sorted
by arrival, each with the watermark it saw (``wm``). The rules:

* A record at ``t`` covers ``[t, t + gap)`` and merges with the open
  sessions it overlaps or touches; merged sessions sum their counters and
  keep all pending early-result requests.
* If the merged session has ``end - 1 + lateness <= wm`` the record is
  dropped and nothing changes. Otherwise, if ``end - 1 <= wm`` (only with
  allowed lateness) the session emits a ``late`` pane at once.
* A kept, flagged record adds a request at ``t``; its session emits an
  ``early`` pane when the watermark reaches ``t``. A request already behind
  the watermark waits for its next advance. Requests at or after
  ``end - 1`` are void.
* The deadline ``end - 1`` emits the ``on_time`` pane; without allowed
  lateness the session then closes, otherwise it closes once the watermark
  reaches ``end - 1 + lateness``. At the end of the input all fire.
* A firing emits a pane only if the session holds rows no earlier pane
  showed. Earlier panes are never retracted.

Firings happen when a marker raises the watermark. The log's clock rises
are known in advance, so every timer knows the value of the rise that
fires it (``w_fire``): the first rise at or after its time that comes after
its registration. A group therefore processes its firings in exactly the
order the whole log would, and each pane carries an emission key
``(w_emit, phase, t)`` that orders panes across groups of the same key.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

NO_WM = -(1 << 62)
NEVER = 1 << 62


@dataclass(slots=True)
class Record:
    seq: int
    ts: int
    flag: bool
    wm: int  # watermark at arrival, NO_WM when none yet
    next_rise: int = NEVER  # first clock rise after this record
    rise_at_ts: int = NEVER  # first clock rise >= ts
    rise_at_end: int = NEVER  # first clock rise >= ts + gap - 1
    payload: tuple = ()
    amount: int = 0  # value to sum per session, in integer units
    count: int = 1  # a run of records that only extend one open session is handled as one
    until: int | None = None  # event time of the run's last record


@dataclass(slots=True)
class Pane:
    start: int
    end: int
    kind: str
    fire_ts: int
    n_rows: int
    n_new: int
    w_emit: int
    phase: int
    order_t: int
    line: str | None = None


@dataclass(eq=False)
class Session:
    start: int
    end: int
    end_rise: int
    count: int = 0
    shown: int = 0
    total: int = 0
    requests: list = field(default_factory=list)  # (w_fire, t, registered_wm, seq)
    deadline: tuple | None = None  # (w_fire, registered_wm)
    members: list = field(default_factory=list)  # (seq, payload), sorted by seq
    panes: list = field(default_factory=list)


@dataclass(slots=True)
class Answer:
    """What became of a flagged record's request: an early pane, nothing new to show, or dropped with its record."""

    seq: int
    ts: int
    wm: int
    outcome: str
    w_fire: int | None = None


class SessionTracker:
    """Open sessions of one group and the rules above.

    ``exact_order`` uses the clock-rise facts of each record to fire timers
    at the same marker as the whole log would; without it a timer fires at
    the first record whose watermark reaches it. Its emission key is then the
    earliest watermark that can fire it, which gives the same order.
    """

    def __init__(
        self,
        gap: int,
        lateness: int = 0,
        early: bool = False,
        exact_order: bool = True,
        keep_members: bool = False,
        line_prefix: str | None = None,
    ):
        self.gap = gap
        self.lateness = lateness
        self.early = early
        self.exact_order = exact_order
        self.keep_members = keep_members or line_prefix is not None
        self.line_prefix = line_prefix
        self.open: list[Session] = []
        self.panes: list[Pane] = []
        self.closed: list[Session] = []
        self.dropped: list[Record] = []
        self.answers: list[Answer] = []
        # Timers registered since the last advance are never due at the same
        # watermark, so an advance without a rise has nothing to do.
        self._advanced_to = NO_WM - 1

    # -- timers -------------------------------------------------------------

    def _due(self, w_fire: int, t: int, registered_wm: int, wm: int) -> bool:
        if self.exact_order:
            return w_fire <= wm
        return wm >= t and wm > registered_wm

    def _key(self, w_fire: int, t: int, registered_wm: int) -> int:
        return w_fire if self.exact_order else max(t, registered_wm + 1)

    def advance(self, wm: int) -> None:
        """Fire every timer the watermark ``wm`` has reached, in time order."""
        if wm <= self._advanced_to or not self.open:
            self._advanced_to = max(self._advanced_to, wm)
            return
        self._advanced_to = wm
        due = []
        for s in self.open:
            for req in s.requests:
                if self._due(req[0], req[1], req[2], wm):
                    due.append((self._key(*req[:3]), req[1], s.start, 0, id(s), s, req))
            if s.deadline is not None and self._due(s.deadline[0], s.end - 1, s.deadline[1], wm):
                w_emit = self._key(s.deadline[0], s.end - 1, s.deadline[1])
                due.append((w_emit, s.end - 1, s.start, 1, id(s), s, None))
        if due:
            due.sort(key=lambda d: d[:5])
            shown_at = None  # session and time of the last early pane; requests for one time share it
            for w_emit, t, _start, is_deadline, _sid, s, req in due:
                if s not in self.open:
                    continue
                if is_deadline:
                    s.deadline = None
                    self._fire(s, "on_time", s.end - 1, w_emit, 0, s.end - 1)
                    if self.lateness == 0:
                        self._close(s)
                else:
                    s.requests.remove(req)
                    if t < s.end - 1:
                        if self._fire(s, "early", t, w_emit, 0, t):
                            shown_at = (s, t)
                        outcome = "early" if shown_at == (s, t) else "unchanged"
                        self.answers.append(Answer(req[3], t, req[2], outcome, w_emit))
        if self.lateness:
            for s in [s for s in self.open if s.end - 1 + self.lateness <= wm]:
                self._close(s)

    # -- records ------------------------------------------------------------

    def add(self, r: Record) -> None:
        self.advance(r.wm)
        t, gap = r.ts, self.gap
        reach = (t if r.until is None else r.until) + gap
        touching = [s for s in self.open if s.start <= reach and t <= s.end]
        start = min([t] + [s.start for s in touching])
        end = max([reach] + [s.end for s in touching])
        if end - 1 + self.lateness <= r.wm:
            self.dropped.append(r)
            if self.early and r.flag:
                self.answers.append(Answer(r.seq, t, r.wm, "dropped"))
            return
        end_rise = max([(reach, r.rise_at_end)] + [(s.end, s.end_rise) for s in touching])[1]
        if touching:
            m = touching[0]
            changed = len(touching) > 1 or (start, end) != (m.start, m.end)
            for o in touching[1:]:
                self._absorb(m, o)
        else:
            m = Session(start=t, end=reach, end_rise=end_rise)
            self.open.append(m)
            changed = True
        m.start, m.end, m.end_rise = start, end, end_rise
        m.count += r.count
        m.total += r.amount
        if self.keep_members:
            m.members.append((r.seq, r.payload))
        if m.end - 1 <= r.wm:
            m.deadline = None
            self._fire(m, "late", r.wm, r.wm, 1, r.seq)
            return
        if self.early and r.flag:
            m.requests.append((max(r.rise_at_ts, r.next_rise), t, r.wm, r.seq))
        if changed or m.deadline is None:
            m.deadline = (max(m.end_rise, r.next_rise), r.wm)

    def _absorb(self, m: Session, o: Session) -> None:
        m.count += o.count
        m.shown += o.shown
        m.total += o.total
        m.requests.extend(o.requests)
        if self.keep_members:
            m.members = list(heapq.merge(m.members, o.members))
        m.panes.extend(o.panes)
        self.open.remove(o)

    def finish(self) -> None:
        """End of input: the watermark jumps past every timer."""
        self.advance(NEVER)
        for s in list(self.open):
            self._close(s)

    # -- output -------------------------------------------------------------

    def _fire(self, s: Session, kind: str, fire_ts: int, w_emit: int, phase: int, order_t: int) -> bool:
        """Emit a pane if the session holds rows that no earlier one showed, and tell whether it did."""
        new = s.count - s.shown
        if new <= 0:
            return False
        s.shown = s.count
        line = None
        if self.line_prefix is not None:
            line = self._line(s, self.line_prefix)
        pane = Pane(s.start, s.end, kind, fire_ts, s.count, new, w_emit, phase, order_t, line)
        self.panes.append(pane)
        s.panes.append(pane)
        return True

    def _line(self, s: Session, prefix: str) -> str:
        labels = ", ".join(p[0] for _seq, p in s.members)
        return f"{prefix}TimeWindow{{start={s.start}, end={s.end}}} : {labels}"

    def _close(self, s: Session) -> None:
        self.open.remove(s)
        self.closed.append(s)

    def session_line(self, s: Session) -> str:
        return self._line(s, "")


def pane_sort_key(p: Pane) -> tuple:
    return (p.w_emit, p.phase, p.order_t, p.start)
