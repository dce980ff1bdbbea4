"""Session jobs on whole tables, compared with a single-threaded replay of each log."""

from __future__ import annotations

import pandas as pd
import pytest

from eventide.plans import log_sessions, room_sessions
from tests.brute_sessions import replay_all
from tests.conftest import ms


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _raw(tables):
    return pd.read_parquet(f"{tables}/arrival_log.parquet")


def _panes(got: pd.DataFrame) -> pd.DataFrame:
    got = got.copy()
    for c in ("window_start", "window_end", "fire_ts"):
        if c in got:
            got[c] = ms(got[c])
    return got


def _same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    cols = list(want.columns)
    got = got[cols].sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.astype(str).values == want.astype(str).values).all()


PANE_COLS = ["log_id", "key", "pane_no", "window_start", "window_end", "pane", "n_rows", "n_new"]


@pytest.mark.parametrize(
    "job, kw",
    [
        (log_sessions.log_early_sessions, dict(early=True)),
        (log_sessions.log_sessions_allowed_lateness, dict(lateness=10)),
        (log_sessions.log_early_sessions_allowed_lateness, dict(early=True, lateness=10)),
    ],
)
def test_panes_match_replay(spark, tables, job, kw):
    want = pd.DataFrame(replay_all(_raw(tables), gap=5, **kw)["panes"])
    got = _panes(job(spark, tables).toPandas())
    cols = PANE_COLS + (["fire_ts"] if "fire_ts" in got else [])
    _same(got, want[cols], ["log_id", "key", "pane_no"])


def test_non_keyed_early_lines_match_replay(spark, tables):
    want = pd.DataFrame(replay_all(_raw(tables), gap=5, early=True, keyed=False)["panes"])
    got = _panes(log_sessions.log_global_early_sessions(spark, tables).toPandas())
    cols = ["log_id", "pane_no", "window_start", "window_end", "pane", "fire_ts", "n_rows",
            "n_new", "line"]
    _same(got, want[cols], ["log_id", "pane_no"])


def test_keyed_pane_lines_match_replay(spark, tables):
    want = pd.DataFrame(replay_all(_raw(tables), gap=5, early=True)["panes"])
    got = _panes(log_sessions.log_early_pane_lines(spark, tables).toPandas())
    _same(got, want[["log_id", "key", "pane_no", "fire_ts", "pane", "line"]],
          ["log_id", "key", "pane_no"])


def test_sessions_and_drops_partition_the_records(spark, tables):
    ref = replay_all(_raw(tables), gap=5)
    sessions = _panes(log_sessions.log_sessions_late(spark, tables).toPandas())
    want = pd.DataFrame(ref["sessions"])[["log_id", "key", "window_start", "window_end", "n_rows"]]
    _same(sessions, want, ["log_id", "key", "window_start"])
    dropped = log_sessions.log_dropped_records(spark, tables).toPandas()
    want_drops = pd.DataFrame(ref["drops"], columns=["log_id", "seq"])
    _same(dropped, want_drops, ["log_id", "seq"])
    members = log_sessions.log_session_members(spark, tables).toPandas()
    seqs = [m["seq"] for arr in members["members"] for m in arr]
    assert len(seqs) == len(set(seqs)) == sessions["n_rows"].sum()
    assert (members["n_members"] == members["members"].map(len)).all()


def test_global_session_lines_match_replay(spark, tables):
    ref = replay_all(_raw(tables), gap=3, keyed=False)["sessions"]
    want = sorted(
        (r["log_id"], f"TimeWindow{{start={r['window_start']}, end={r['window_end']}}} : "
         + ", ".join(m[1] for m in r["members"]))
        for r in ref
    )
    got = log_sessions.log_global_sessions(spark, tables).toPandas()
    assert sorted(zip(got["log_id"], got["line"])) == want


def test_pane_counts_and_early_vs_final(spark, tables):
    ref = replay_all(_raw(tables), gap=5, early=True)
    panes = pd.DataFrame(ref["panes"])
    counts = log_sessions.log_pane_counts(spark, tables).toPandas().set_index(["log_id", "key"])
    early = panes[panes.pane == "early"].groupby(["log_id", "key"]).size()
    assert (counts["n_early"] == early.reindex(counts.index, fill_value=0)).all()
    assert (counts["n_kept"] + counts["n_dropped"] > 0).all()
    assert (counts["n_on_time"] <= counts["n_sessions"]).all()
    sessions = [s for s in ref["sessions"] if any(p["pane"] == "early" for p in s["panes"])]
    got = log_sessions.log_early_vs_final(spark, tables).toPandas()
    assert len(got) == len(sessions)
    assert (got["rows_first"] <= got["rows_final"]).all()
    want = {
        (s["log_id"], s["key"], s["window_start"]): (
            min(p["pane_no"] for p in s["panes"] if p["pane"] == "early"), len(s["panes"]))
        for s in sessions
    }
    first_rows = {(p["log_id"], p["key"], p["pane_no"]): p["n_rows"] for p in ref["panes"]}
    for r in got.itertuples():
        key = (r.log_id, r.key, int(ms(pd.Series([r.window_start])).iloc[0]))
        first_no, n_panes = want[key]
        assert r.n_panes == n_panes
        assert r.rows_first == first_rows[(r.log_id, r.key, first_no)]


def test_session_splits_match_replay(spark, tables):
    raw = _raw(tables)
    live = replay_all(raw, gap=3, keyed=False)
    whole = replay_all(raw[raw["wm_ts"].isna()], gap=3, keyed=False)["sessions"]
    want = []
    for s in whole:
        inside = lambda log_id, t: log_id == s["log_id"] and s["window_start"] <= t < s["window_end"]
        n_live = sum(inside(x["log_id"], x["window_start"]) for x in live["sessions"])
        n_dropped = sum(inside(x["log_id"], x["ts"]) for x in live["drops"])
        if n_live != 1 or n_dropped:
            want.append((s["log_id"], s["window_start"], s["window_end"], s["n_rows"], n_live, n_dropped))
    got = _panes(log_sessions.log_session_splits(spark, tables).toPandas())
    assert want and sorted(got.itertuples(index=False, name=None)) == sorted(want)


def test_request_delays_match_replay(spark, tables):
    want = pd.DataFrame(replay_all(_raw(tables), gap=5, early=True)["requests"])
    got = log_sessions.log_request_delay(spark, tables).toPandas()
    assert set(got["outcome"]) >= {"early", "dropped"}
    plain = lambda v: None if pd.isna(v) else int(v)
    at = lambda v: None if pd.isna(v) else int(pd.Timestamp(v).value // 1_000_000)
    found = sorted(
        (r.log_id, r.seq, r.key, at(r.ts), at(r.wm_ts), r.outcome, at(r.fired_wm), plain(r.waited_markers), plain(r.waited_ms))
        for r in got.itertuples()
    )
    expected = sorted(
        (r.log_id, r.seq, r.key, r.ts, plain(r.wm), r.outcome, plain(r.fired_wm), plain(r.waited_markers), plain(r.fired_wm - r.wm))
        for r in want.astype({"fired_wm": "float", "wm": "float"}).itertuples()
    )
    assert found == expected


def test_split_simple_sessions_give_the_same_answer(spark, tables):
    ref = replay_all(_raw(tables), gap=5)
    want = pd.DataFrame(ref["sessions"])[["log_id", "key", "window_start", "window_end", "n_rows"]]
    got = _panes(log_sessions.log_sessions_late(spark, tables, split_simple=True).toPandas())
    _same(got, want, ["log_id", "key", "window_start"])
    plain = log_sessions.log_global_sessions(spark, tables).toPandas()
    split = log_sessions.log_global_sessions(spark, tables, split_simple=True).toPandas()
    assert sorted(zip(plain["log_id"], plain["line"])) == sorted(zip(split["log_id"], split["line"]))
    members = log_sessions.session_members(spark, tables, keyed=False, gap_ms=3, split_simple=True)
    assert members.count() == split["n_rows"].sum()


def test_room_sessions_match_a_replay_in_arrival_order(spark, tables):
    raw = pd.read_parquet(f"{tables}/readings.parquet").dropna(subset=["location", "time", "temp"]).drop_duplicates("reading_id")
    gap, wm, open_, closed = 600_000, float("-inf"), {}, []
    for r in raw.sort_values(["received_at", "reading_id"]).itertuples():
        t, sessions = int(r.time), open_.setdefault(r.location, [])
        closed += [(r.location, *s) for s in sessions if s[1] - 1 <= wm]
        sessions[:] = [s for s in sessions if s[1] - 1 > wm]
        touching = [s for s in sessions if s[0] <= t + gap and t <= s[1]]
        start, end = min([t, *(s[0] for s in touching)]), max([t + gap, *(s[1] for s in touching)])
        if end - 1 > wm:
            sessions[:] = [s for s in sessions if s not in touching]
            sessions.append((start, end, 1 + sum(s[2] for s in touching), r.temp + sum(s[3] for s in touching)))
        wm = max(wm, t)
    closed += [(location, *s) for location, sessions in open_.items() for s in sessions]
    got = _panes(room_sessions.room_sessions_late(spark, tables).toPandas().rename(
        columns={"session_start": "window_start", "session_end": "window_end"}
    ))
    found = {(r.location, r.window_start, r.window_end, r.n_readings): r.avg_temp_c for r in got.itertuples()}
    assert found == {(room, start, end, n): pytest.approx((total / n - 32) * 0.556) for room, start, end, n, total in closed}
    assert len(got) == len(closed)
