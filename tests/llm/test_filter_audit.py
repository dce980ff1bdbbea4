"""The filter audit against a count over all documents at once, for files in any order."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import permutations

import pandas as pd

from eventide.llm.filter_audit import audit_filters
from tests.conftest import assert_frames_match

# Made up for the test: texts that fail different filters, some several times and with falling ids.
LONG = " ".join(f"word{i}" for i in range(120))
DOCUMENTS = [
    (90, LONG, "en"), (80, LONG, "de"), (81, LONG + " $5", "en"), (7, None, "en"), (6, "", None), (5, "\x0b\t\n", "en"),
    (70, LONG, "en"), (60, "spam " * 300, "en"), (61, LONG.upper(), "de"), (62, "é ½ x", ""), (10, LONG, None),
    (11, LONG, "en"), (3, "spam " * 300, "en"), (3, "spam " * 300, "en"), (2, "ÀÉ" * 50_000, "fr"), (None, LONG, "fr"),
    (None, "no id", "fr"),
]
LABELS = pd.DataFrame({"doc_id": [90, 80, 70, 10, 3, 62], "quality": [1, 1, 0, 1, None, 1], "toxic": [0, 1, 1, 0, 1, None]})


def expected(rows: list[tuple]) -> pd.DataFrame:
    least: dict[str, float] = {}
    for doc_id, text, _ in rows:
        least[text or ""] = min(least.get(text or "", 1e30), 1e20 if doc_id is None else doc_id)
    marks = LABELS.set_index("doc_id")
    failures = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": least[text] < (1e20 if doc_id is None else doc_id),
        }
        quality, toxic = marks.loc[doc_id] if doc_id in marks.index else (0, 0)
        failures.append((lang or "", {f for f in failed if failed[f]}, quality == 1, toxic == 1))
    out, shares = [], defaultdict(int)
    for part in {f[0] for f in failures}:
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                here = [f for f in failures if f[0] == part]
                gone = [f for f in here if f[1] & set(order[: step - 1])]
                removed = [f for f in here if name in f[1] and f not in gone]
                shares[part, name] += len(removed)
                out.append((
                    part, order, step, len(here) - len(gone) - len(removed), len(removed), sum(name in f[1] for f in gone),
                    sum(f[1] == {name} for f in here), sum(f[2] for f in removed), sum(f[3] for f in removed),
                ))
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return pd.DataFrame(out, columns=names).assign(shapley=[shares[r[0], r[1][r[2] - 1]] for r in out])


def test_smaller_ids_that_come_later_take_earlier_verdicts_back(spark, scratch_dir):
    labels = spark.createDataFrame(LABELS.astype({"doc_id": "int64"}))
    folder, output = f"{scratch_dir}/documents", f"{scratch_dir}/audit"
    os.makedirs(folder)

    def land(name: str, rows: list[tuple]) -> None:
        frame = pd.DataFrame(rows, columns=["doc_id", "text", "lang"]).astype({"doc_id": "Int64", "text": "string", "lang": "string"})
        frame.assign(digest="clash", n=1).to_parquet(f"{folder}/{name}.parquet", index=False)

    land("0", DOCUMENTS[:3])
    land("1", DOCUMENTS[3:7])
    got = audit_filters(spark, folder, labels, output, buckets=3, files_per_batch=1).toPandas()
    assert_frames_match(got, expected(DOCUMENTS[:7]))
    land("2", DOCUMENTS[7:12])
    land("3", DOCUMENTS[12:])
    got = audit_filters(spark, folder, labels, output, buckets=3, files_per_batch=1).toPandas()
    assert_frames_match(got, expected(DOCUMENTS))


def test_an_empty_table_gives_no_rows(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark, f"{scratch_dir}/documents", labels, f"{scratch_dir}/audit", 1, 1).count() == 0
