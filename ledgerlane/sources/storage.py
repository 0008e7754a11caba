"""Where jobs put their output, and how a set of tables is published whole.

Output folders live under the shared folder the session names in
``spark.checkpoint.dir`` unless the caller passes one.  A set of tables is
first written to a hidden staging folder next to its destination and then
renamed into place with one file-system rename, so readers see either the
complete set or nothing; a job stopped half-way leaves only a staging
folder, which the next run ignores.
"""

from __future__ import annotations

import tempfile
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WRITERS = 4


def shared_dir(spark: SparkSession) -> str:
    """The session's shared scratch folder.

    On a cluster this must be set (it has to be visible to every
    executor); only a local-mode session gets a private folder when it is
    unset.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="ledgerlane-")
        spark.conf.set(CHECKPOINT_DIR_CONF, local)
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the session's setting."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerlane-output/{label}-{uuid.uuid4().hex[:12]}"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or object store) and the path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    destination: str,
    sort_by: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write every table to ``destination/<name>`` as one all-or-nothing step.

    Refuses an existing destination, so inputs are never overwritten.
    Rows are ordered within each file by ``sort_by[name]`` when given;
    sorting within partitions needs no shuffle.
    """
    if path_exists(spark, destination):
        raise FileExistsError(f"output folder already exists: {destination}")
    parent, _, leaf = destination.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{leaf}-{uuid.uuid4().hex[:8]}"

    def write(name: str) -> None:
        keys = (sort_by or {}).get(name)
        out = tables[name].sortWithinPartitions(*keys) if keys else tables[name]
        out.write.mode("errorifexists").parquet(f"{staging}/{name}")

    # Small tables leave most cores idle, so a few are written at a time.
    with ThreadPool(WRITERS) as pool:
        pool.map(write, tables, chunksize=1)
    fs, src = filesystem(spark, staging)
    _, dst = filesystem(spark, destination)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {destination}")
    return {name: f"{destination}/{name}" for name in tables}


def publish_table(spark: SparkSession, df: DataFrame, destination: str, sort_by: list[str] | None = None) -> str:
    """Write one table to ``destination`` whole or not at all."""
    parent, _, leaf = destination.rstrip("/").rpartition("/")
    if path_exists(spark, destination):
        raise FileExistsError(f"output folder already exists: {destination}")
    staging = f"{parent}/_staging-{leaf}-{uuid.uuid4().hex[:8]}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(staging)
    fs, src = filesystem(spark, staging)
    _, dst = filesystem(spark, destination)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {destination}")
    return destination
