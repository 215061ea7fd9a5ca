"""Restartable jobs: process an input dataset in units, each committed once.

A run first records a manifest of its units (groups of input files, in path
order, up to a target size), so a restart sees the same units even if more
files have landed since. Each unit is written to its own folder through
Spark's commit protocol, whose ``_SUCCESS`` file marks it finished; a restart
skips finished units and rewrites any half-written one whole. When every unit
is finished a ``_COMPLETE`` marker is written and the table is read as one.

File-system calls go through Hadoop's ``FileSystem``, so the output folder may
be on any storage Spark can write to.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_units.json"
COMPLETE = "_COMPLETE"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _file_sizes(spark: SparkSession, files: list[str]) -> list[int]:
    """Sizes of the files, from one listing of each folder that holds some of them."""
    sizes: dict[str, int] = {}
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        fs, p = _path(spark, folder)
        for status in fs.listStatus(p):
            sizes[status.getPath().toUri().getPath()] = int(status.getLen())
    jvm = spark.sparkContext._jvm
    return [sizes[jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toUri().getPath()] for f in files]


def plan_units(files: list[str], sizes: list[int], target_bytes: int) -> list[list[str]]:
    """Group files, in path order, into units of at most ``target_bytes`` (one file at least)."""
    units: list[list[str]] = []
    current: list[str] = []
    total = 0
    for f, size in sorted(zip(files, sizes)):
        if current and total + size > target_bytes:
            units.append(current)
            current, total = [], 0
        current.append(f)
        total += size
    if current:
        units.append(current)
    return units


def run_in_units(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    target_unit_bytes: int = 16 * 1024**3,
    max_units: int | None = None,
) -> DataFrame | None:
    """Apply ``transform`` to each unit of the Parquet dataset at ``source_path``.

    A unit holds whole files up to ``target_unit_bytes``, at least one, whatever
    the size of the input, so a stop loses one unit's work at most. Each unit is
    a job of its own that runs in parallel over its files.
    Returns the finished table, or None when ``max_units`` stopped the run
    before every unit was finished.
    """
    manifest_path = f"{out_dir}/{MANIFEST}"
    if path_exists(spark, manifest_path):
        units = json.loads(_read_small_file(spark, manifest_path))
    else:
        files = list(spark.read.parquet(source_path).inputFiles())
        units = plan_units(files, _file_sizes(spark, files), target_unit_bytes)
        _write_small_file(spark, manifest_path, json.dumps(units))
    done_now = 0
    for i, unit_files in enumerate(units):
        unit_dir = f"{out_dir}/parts/unit={i:06d}"
        if path_exists(spark, f"{unit_dir}/_SUCCESS"):
            continue
        if max_units is not None and done_now >= max_units:
            return None
        transform(spark.read.parquet(*unit_files)).write.mode("overwrite").parquet(unit_dir)
        done_now += 1
    _write_small_file(spark, f"{out_dir}/{COMPLETE}", "")
    table = spark.read.parquet(f"{out_dir}/parts")
    return table.drop("unit")


def is_complete(spark: SparkSession, out_dir: str) -> bool:
    """True when a unit run has finished every unit."""
    return path_exists(spark, f"{out_dir}/{COMPLETE}")
