"""Result tables written as numbered versions, for atomic replace and merge.

Without a transactional table format, a job never overwrites the folder it
reads. Each write adds a complete new version ``v=<n>`` next to the earlier
ones; readers take the highest version that finished (has ``_SUCCESS``).
A failed or interrupted write leaves no finished version, so readers keep
seeing the previous one, and a rerun simply writes the next version.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventide.session import checkpoint_dir

_VERSION = re.compile(r"^v=(\d+)$")
_BATCH = re.compile(r"^batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def finished_versions(spark: SparkSession, table_path: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        match = _VERSION.match(status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(match.group(1)))
    return sorted(found)


def _batch_numbers(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the ``batch=<n>`` folders, finished or not, the last first."""
    fs, hpath, _ = _fs(spark, table_path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted((int(match[1]) for match in map(_BATCH.match, names) if match), reverse=True)


def finished_batches(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Folders of the latest finished version of each ``batch=<n>`` that a stream wrote."""
    found = {}
    for n in _batch_numbers(spark, table_path):
        if versions := finished_versions(spark, f"{table_path}/batch={n}"):
            found[n] = f"{table_path}/batch={n}/v={versions[-1]}"
    return found


def last_batch(spark: SparkSession, table_path: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the last finished batch, of those before ``before`` if given.

    Looks into the last folders only, however many batches there are.
    """
    for n in _batch_numbers(spark, table_path):
        if before is None or n < before:
            if versions := finished_versions(spark, f"{table_path}/batch={n}"):
                return n, f"{table_path}/batch={n}/v={versions[-1]}"
    return None


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The latest finished version, or None when the table has none yet."""
    versions = finished_versions(spark, table_path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_path}/v={versions[-1]}")


def write_table(df: DataFrame, table_path: str) -> int:
    """Write ``df`` as the next version and return its number."""
    spark = df.sparkSession
    versions = finished_versions(spark, table_path)
    fs, hpath, jvm = _fs(spark, table_path)
    number = (versions[-1] if versions else 0) + 1
    while fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, f"v={number}")):
        number += 1
    df.write.mode("errorifexists").parquet(f"{table_path}/v={number}")
    return number


def merge_by_key(
    new_rows: DataFrame, table_path: str, keys: Sequence[str], delete_missing: bool = False
) -> DataFrame:
    """Upsert: new rows replace table rows with the same key; others stay.

    With ``delete_missing`` table rows whose key is absent from the input are
    removed too (the input is the complete result). Rows of the input must
    already be unique per key. Running the merge again with the same input
    gives a table with the same rows.
    """
    spark = new_rows.sparkSession
    current = read_table(spark, table_path, new_rows.schema)
    if current is None or delete_missing:
        merged = new_rows
    else:
        kept = current.join(new_rows.select(*keys), on=list(keys), how="left_anti")
        merged = kept.unionByName(new_rows)
    write_table(merged, table_path)
    return read_table(spark, table_path, new_rows.schema)


def replace_groups(
    new_rows: DataFrame, table_path: str, groups: DataFrame
) -> DataFrame:
    """Replace the rows of every group in ``groups`` (its columns are the group keys).

    Other groups keep their rows. A group without new rows ends empty, so
    nothing stale from earlier runs remains.
    """
    spark = new_rows.sparkSession
    current = read_table(spark, table_path, new_rows.schema)
    if current is None:
        merged = new_rows
    else:
        kept = current.join(groups.distinct(), on=groups.columns, how="left_anti")
        merged = kept.unionByName(new_rows)
    write_table(merged, table_path)
    return read_table(spark, table_path, new_rows.schema)


def replace_table(new_rows: DataFrame, table_path: str) -> DataFrame:
    """Make the table hold exactly ``new_rows`` (a full recompute)."""
    write_table(new_rows, table_path)
    return read_table(new_rows.sparkSession, table_path, new_rows.schema)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder in shared storage, for a table whose place the caller leaves open."""
    return f"{checkpoint_dir(spark)}/results/{name}-{uuid.uuid4().hex}"


def written(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job write its result as a table and return what the table holds.

    The job takes one more argument, ``output_path``; without it the table
    gets a fresh folder in shared storage.
    """

    @wraps(job)
    def run(spark: SparkSession, tables_dir: str, *args, output_path: str | None = None, **options):
        rows = job(spark, tables_dir, *args, **options)
        return replace_table(rows, output_path or fresh_path(spark, job.__name__))

    return run
