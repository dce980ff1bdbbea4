"""Room names and generator settings against a plain computation over all readings."""

from __future__ import annotations

import statistics
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from eventide.plans import site


def _tables(folder: str) -> list[pd.DataFrame]:
    return [pd.read_parquet(f"{folder}/{name}.parquet") for name in ("readings", "live_readings")]


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _rooms(tables: str) -> dict[str, tuple[str, int]]:
    counts = Counter()
    for table in _tables(tables):
        counts.update(table.dropna(subset="location").drop_duplicates(["location", "reading_id"])["location"])
    same = {}
    for location in sorted(counts, key=lambda name: (-counts[name], name)):
        plain = unicodedata.normalize("NFD", unicodedata.normalize("NFD", location.strip()).casefold())
        same.setdefault(plain, []).append(location)
    return {location: (names[0], counts[location]) for names in same.values() for location in names}


def test_spellings_of_one_room_share_the_most_used_name(spark, tables):
    got = {r.location: (r.room, r.n_readings) for r in site.room_directory(spark, tables).collect()}
    assert got == _rooms(tables)
    assert any(location != room for location, (room, _) in got.items())


def test_only_case_composition_and_outer_white_space_are_folded():
    same = ["Straße 4", "\tSTRASSE 4 ", "strasse 4"]
    assert len({site.folded(s) for s in same}) == 1
    assert site.folded("Café") == site.folded("CAFÉ ") != site.folded("cafe")
    assert site.folded("a  b") != site.folded("a b") and site.folded("\x1ca") != site.folded("a") and site.folded(None) is None


def test_fitted_settings_use_medians_of_each_room(spark, tables):
    readings = _tables(tables)[0].dropna(subset=["location", "time", "temp"]).drop_duplicates("reading_id")
    rooms, temps = _rooms(tables), {}
    for location, temp in zip(readings["location"], readings["temp"]):
        temps.setdefault(rooms[location][0], []).append(temp)
    levels = {room: statistics.median(values) for room, values in temps.items()}
    spreads = [1.4826 * statistics.median(abs(t - levels[room]) for t in values) for room, values in temps.items() if len(values) > 1]
    got = site.sim_config_fit(spark, tables).first()
    assert got.num_rooms == len(levels)
    assert got.mean_f == pytest.approx(statistics.mean(levels.values()))
    assert got.std_f == pytest.approx(statistics.stdev(levels.values()))
    assert got.std2_f == pytest.approx(statistics.mean(s * s for s in spreads) ** 0.5)
