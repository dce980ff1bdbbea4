"""Build tiny arrival logs from a script such as ``"a@1 c@7* W5 b@4 W10"``.

``a@1`` is a record with value ``a`` at 1 ms, a trailing ``*`` flags it,
``W5`` is a watermark marker at 5 ms. Elements are numbered in order.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _ts(ms: int) -> pd.Timestamp:
    return pd.Timestamp(EPOCH + dt.timedelta(milliseconds=ms))


def log_rows(script: str, log_id: int = 1, key: int = 1, first_seq: int = 100) -> list[dict]:
    rows = []
    for i, token in enumerate(script.split()):
        seq = first_seq + i
        if token.startswith("W"):
            rows.append(dict(log_id=log_id, seq=seq, key=0, value=None, ts=None, last=None,
                             wm_ts=_ts(int(token[1:]))))
        else:
            flagged = token.endswith("*")
            value, at = token.rstrip("*").split("@")
            rows.append(dict(log_id=log_id, seq=seq, key=key, value=value, ts=_ts(int(at)),
                             last=flagged, wm_ts=None))
    return rows


def frame(rows: list[dict]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["log_id", "seq", "key", "value", "ts", "last", "wm_ts"])
    df["log_id"] = df["log_id"].astype("int64")
    df["seq"] = df["seq"].astype("int64")
    df["key"] = df["key"].astype("int32")
    df["last"] = df["last"].astype("boolean")
    df["value"] = df["value"].astype("string")
    for c in ("ts", "wm_ts"):
        df[c] = pd.to_datetime(df[c], utc=True).astype("datetime64[us, UTC]")
    return df


def write_tables(folder: str, rows: list[dict]) -> str:
    """A tables folder holding just this arrival log."""
    os.makedirs(folder, exist_ok=True)
    frame(rows).to_parquet(os.path.join(folder, "arrival_log.parquet"), index=False)
    return folder
