"""What the readings tell about the site: which spellings mean one room, and how its temperatures vary."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.common import raw_readings, valid

# Characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A normal spread is this many times the median distance from the middle.
SPREAD_PER_MEDIAN_DISTANCE = 1.4826


def folded(location: str | None) -> str | None:
    """The same text for all spellings that differ only in case, composition or outer white space."""
    if location is None:
        return None
    decomposed = unicodedata.normalize("NFD", location.strip(WHITE_SPACE))
    return unicodedata.normalize("NFD", decomposed.casefold())


def name_rooms(spellings: DataFrame) -> DataFrame:
    """Add ``room`` to distinct ``location`` with ``n_readings``: the spelling most used for the same room.

    Of equally used ones it is the first in code point order.
    """

    def fold(batches):
        for batch in batches:
            yield batch.assign(folded=batch["location"].map(folded))

    keyed = spellings.select("location", "n_readings").mapInPandas(fold, "location string, n_readings bigint, folded string")
    names = keyed.groupBy("folded").agg(F.min(F.struct(-F.col("n_readings"), F.col("location").alias("room")))["room"].alias("room"))
    return keyed.join(names, "folded").select("location", "room", "n_readings")


def room_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored spelling of a room with the name of its room, over both tables of readings."""
    counts = [
        raw_readings(spark, tables_dir, table).where("location is not null").select("location", "reading_id").distinct().groupBy("location").count()
        for table in ("readings", "live_readings")
    ]
    spellings = counts[0].unionByName(counts[1]).groupBy("location").agg(F.sum("count").alias("n_readings"))
    return name_rooms(spellings)


def sim_config_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings with which the sensor generator gives a feed like the stored readings.

    Medians stand for means, so a sensor's glitches hardly count.
    """
    readings = valid(spark, tables_dir).where(~F.isnan("temp") & (F.abs("temp") < float("inf"))).select("location", "temp")
    rooms = room_directory(spark, tables_dir).select("location", "room")
    temps = readings.groupBy("location", "temp").count().join(rooms, "location").groupBy("room", "temp").agg(F.sum("count").alias("n"))
    levels = temps.groupBy("room").agg(F.percentile("temp", F.lit(0.5), F.col("n")).alias("level"), F.sum("n").alias("readings"))
    distances = temps.join(levels, "room").groupBy("room").agg(
        F.first("level").alias("level"), F.first("readings").alias("readings"),
        F.percentile(F.abs(F.col("temp") - F.col("level")), F.lit(0.5), F.col("n")).alias("distance"),
    )
    spread = F.when(F.col("readings") > 1, F.col("distance") * SPREAD_PER_MEDIAN_DISTANCE)
    fitted = distances.agg(
        F.avg("level").alias("mean_f"),
        F.stddev_samp("level").alias("std_f"),
        F.sqrt(F.avg(spread * spread)).alias("std2_f"),
        F.count("*").cast("int").alias("num_rooms"),
    )
    return fitted.where("num_rooms > 0")
