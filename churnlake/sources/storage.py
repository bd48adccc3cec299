"""Where jobs write, and versioned snapshots of datasets.

Every dataset a job writes is versioned: ``<root>/<run_id>/`` holds one
complete snapshot, where ``run_id`` is ``YYYY-MM-DD_HH-MM-SS`` (UTC) or a plain
date for day-keyed snapshots.  Snapshots are never overwritten; a snapshot is
complete once Spark's ``_SUCCESS`` marker is in its folder, and readers ignore
incomplete ones.

Jobs write below a shared folder: the session's ``spark.checkpoint.dir``,
which on a cluster names storage every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_ID_RE = re.compile(r"^\d{4}-\d{2}-\d{2}(_\d{2}-\d{2}-\d{2})?$")
RUN_ID_FORMAT = "%Y-%m-%d_%H-%M-%S"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for snapshots and checkpoints"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/churnlake/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder under the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/churnlake/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def utc_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime(RUN_ID_FORMAT)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names directly below ``path`` with a flag for directories; empty when it does not exist."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(jpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a JSON document) through the Hadoop file system."""
    fs, jpath = _jvm_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file (a marker or a JSON document) through the Hadoop file system."""
    fs, jpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Run ids under ``root`` whose snapshot is complete, in ascending name order."""
    runs = []
    for name, is_dir in list_folder(spark, root):
        if is_dir and RUN_ID_RE.match(name) and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            runs.append(name)
    return sorted(runs)


def latest_run(spark: SparkSession, root: str) -> str:
    """The newest complete run id under ``root``; an error when there is none."""
    runs = complete_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return runs[-1]


def new_run_id(spark: SparkSession, root: str, run_id: str | None = None) -> str:
    """``run_id`` or the current UTC time, moved forward a second at a time past existing runs."""
    if run_id is not None:
        if not RUN_ID_RE.match(run_id):
            raise ValueError(f"run id {run_id!r} is not YYYY-MM-DD or YYYY-MM-DD_HH-MM-SS")
        return run_id
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    while path_exists(spark, f"{root}/{utc_run_id(now)}"):
        now += dt.timedelta(seconds=1)
    return utc_run_id(now)


def write_snapshot(
    df: DataFrame,
    root: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write ``df`` as a new snapshot ``<root>/<run_id>/`` and return it read back.

    The write fails rather than replace an existing snapshot.  Reading the
    result back cuts the lineage, so later stages start from stored rows.
    """
    spark = df.sparkSession
    rid = new_run_id(spark, root, run_id)
    path = f"{root}/{rid}"
    writer = df.write.mode("errorifexists").options(**options)
    writer.format(fmt).save(path)
    return spark.read.schema(df.schema).options(**options).format(fmt).load(path)


def read_latest_snapshot(spark: SparkSession, root: str, schema=None, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read the newest complete snapshot of a versioned dataset."""
    path = f"{root}/{latest_run(spark, root)}"
    reader = spark.read.options(**options).format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_all_snapshots(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read every complete snapshot of a parquet dataset as one table with a ``run_id`` column."""
    from pyspark.sql import functions as F

    runs = complete_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*[f"{root}/{r}" for r in runs])
    run_id = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.withColumn("run_id", run_id)
