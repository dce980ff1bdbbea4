"""Hand-derived scenarios for windows and sessions under explicit watermarks.

Each test replays a tiny made-up log: records ``v@t`` (``*`` flags an early
request) and watermark markers ``Wt``, in arrival order.
"""

from __future__ import annotations

from eventide.plans import log_sessions, logs
from tests.conftest import ms
from tests.logs_builder import log_rows, write_tables


def _tables(scratch_dir, script, **kw):
    return write_tables(scratch_dir, log_rows(script, **kw))


# k's windows are closed before m comes; m still counts in the later one of its two.
SLIDING_SCRIPT = "k@23 W31 m@27 n@36 W60"


def test_sliding_window_drops_only_closed_pairs(spark, scratch_dir):
    got = logs.log_sliding_members(spark, _tables(scratch_dir, SLIDING_SCRIPT)).toPandas()
    members = {15: "k,23", 20: "k,23", 25: "m,27", 30: "n,36", 35: "n,36"}
    assert dict(zip(ms(got["window_start"]), got["line"])) == {
        start: f"TimeWindow{{start={start}, end={start + 10}}} triggered : MyRecord({m})" for start, m in members.items()
    }


def test_sliding_window_backfill_keeps_everything(spark, scratch_dir):
    got = logs.log_sliding_all(spark, _tables(scratch_dir, SLIDING_SCRIPT)).toPandas()
    assert dict(zip(ms(got["window_start"]), got["n_rows"])) == {15: 1, 20: 2, 25: 1, 30: 1, 35: 1}


def _global_lines(spark, tables):
    got = log_sessions.log_global_sessions(spark, tables).toPandas()
    return sorted(got["line"])


def test_touching_sessions_merge(spark, scratch_dir):
    # q ends where r begins and begins where p ends, so it joins all that came before.
    tables = _tables(scratch_dir, "p@50 r@56 s@57 q@53 W90")
    assert _global_lines(spark, tables) == [
        "TimeWindow{start=50, end=60} : MyRecord(p,50), MyRecord(r,56), MyRecord(s,57), MyRecord(q,53)"
    ]


def test_closed_session_stays_closed(spark, scratch_dir):
    tables = _tables(scratch_dir, "p@50 r@56 W54 q@53 s@58 W90")
    assert _global_lines(spark, tables) == [
        "TimeWindow{start=50, end=53} : MyRecord(p,50)",
        "TimeWindow{start=53, end=61} : MyRecord(r,56), MyRecord(q,53), MyRecord(s,58)",
    ]


def test_gap_apart_records_are_separate(spark, scratch_dir):
    tables = _tables(scratch_dir, "a@1 b@5 W20")
    assert _global_lines(spark, tables) == [
        "TimeWindow{start=1, end=4} : MyRecord(a,1)",
        "TimeWindow{start=5, end=8} : MyRecord(b,5)",
    ]


def test_late_record_joins_open_session(spark, scratch_dir):
    tables = _tables(scratch_dir, "p@104 q@106 W106 r@102 W200")
    assert _global_lines(spark, tables) == [
        "TimeWindow{start=102, end=109} : MyRecord(p,104), MyRecord(q,106), MyRecord(r,102)"
    ]


def test_record_behind_closed_watermark_is_dropped(spark, scratch_dir):
    tables = _tables(scratch_dir, "W10 x@2 W20")
    assert _global_lines(spark, tables) == []
    dropped = log_sessions.log_dropped_records(spark, tables, gap_ms=3).toPandas()
    assert list(dropped["seq"]) == [101]
    assert list(ms(dropped["wm_ts"])) == [10]


def test_input_end_closes_open_sessions(spark, scratch_dir):
    tables = _tables(scratch_dir, "a@1")
    got = log_sessions.log_sessions_allowed_lateness(spark, tables, gap_ms=3, lateness_ms=0)
    rows = got.toPandas()
    assert list(rows["pane"]) == ["on_time"]
    assert (ms(rows["window_start"])[0], ms(rows["window_end"])[0]) == (1, 4)


# One session grows at both ends between two early results; another gives one and then its last record.
EARLY_SCRIPT = "u@100 v@103* W101 w@107 W104 x@109* W108 y@96 W120 z@131* t@129 W132 q@134 W150"


def test_early_panes_merge_and_suppress(spark, scratch_dir):
    tables = _tables(scratch_dir, EARLY_SCRIPT)
    got = log_sessions.log_early_sessions(spark, tables).toPandas().sort_values("pane_no")
    panes = list(
        zip(got["pane_no"], ms(got["window_start"]), ms(got["window_end"]), got["pane"],
            ms(got["fire_ts"]), got["n_rows"], got["n_new"])
    )
    assert panes == [
        (1, 100, 112, "early", 103, 3, 3),
        (2, 96, 114, "early", 109, 5, 2),
        (3, 129, 136, "early", 131, 2, 2),
        (4, 129, 139, "on_time", 138, 3, 1),
    ]


def test_early_pane_lines(spark, scratch_dir):
    tables = _tables(scratch_dir, EARLY_SCRIPT)
    got = log_sessions.log_early_pane_lines(spark, tables).toPandas().sort_values("pane_no")
    assert got["line"].iloc[1] == (
        "[apply] TimeWindow{start=96, end=114} : MyRecord(u,100), MyRecord(v,103,last=true), "
        "MyRecord(w,107), MyRecord(x,109,last=true), MyRecord(y,96)"
    )


def test_early_request_behind_watermark_waits(spark, scratch_dir):
    tables = _tables(scratch_dir, "a@10 W12 b@11* c@13 W13 W30")
    got = log_sessions.log_early_sessions(spark, tables).toPandas()
    assert len(got) == 1
    row = got.iloc[0]
    assert (row["pane"], int(ms(got["fire_ts"])[0]), row["n_rows"]) == ("early", 11, 3)
    assert (int(ms(got["window_start"])[0]), int(ms(got["window_end"])[0])) == (10, 18)


def test_allowed_lateness_late_pane(spark, scratch_dir):
    tables = _tables(scratch_dir, "a@1 W5 b@2 W30 c@3")
    got = log_sessions.log_sessions_allowed_lateness(
        spark, tables, gap_ms=3, lateness_ms=10
    ).toPandas().sort_values("pane_no")
    assert list(got["pane"]) == ["on_time", "late"]
    assert list(got["n_rows"]) == [1, 2]
    assert list(ms(got["window_end"])) == [4, 5]


def test_pane_counts_laws(spark, scratch_dir):
    tables = _tables(scratch_dir, EARLY_SCRIPT)
    got = log_sessions.log_pane_counts(spark, tables).toPandas()
    row = got.iloc[0]
    assert (row.n_early, row.n_on_time, row.n_kept, row.n_dropped, row.n_sessions) == (3, 1, 8, 0, 2)

