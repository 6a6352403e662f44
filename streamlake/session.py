"""Session settings: UTC time, adaptive execution and S3A options."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Dates are cut in UTC, and adaptive execution
# re-plans joins and splits skewed partitions at run time.  It may leave partitions
# small, so that the many folders of a small micro-batch are written by all cores.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Settings of jobs that run file streams on mounted folders.  Files are written without Hadoop's
# checksum files beside them: for every file it starts a process to set its permissions, which
# costs more than writing a small file.  The log of read files is merged every 100 micro-batches,
# not every 10, since each time all entries so far are written again.  The log of written files
# keeps Spark's interval: sessions with another one could not read the output.  The files of a
# micro-batch are looked up without a Spark job, which takes longer than the lookup.
STREAM_DEFAULTS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def s3a_options(endpoint: str | None = None, region: str | None = None, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for the landing, output and checkpoint buckets.

    Credentials are left to the S3A default provider chain (static keys in the
    environment, then the instance profile).
    """
    opts = {"spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false"}
    if endpoint:
        opts["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if region:
        opts["spark.hadoop.fs.s3a.endpoint.region"] = region
    return opts


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, as ``--py-files`` would.

    The pandas UDFs and per-partition writers run in those workers.  The zip is
    built once per Spark application on the driver and distributed by Spark.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="streamlake-pyfiles-")
    archive = os.path.join(folder, "streamlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session defaults the jobs depend on and ship the package to workers.

    A file stream resolves the files of each micro-batch with one listing task
    per file by default; a few tasks per core do the same work without
    scheduling thousands of tiny tasks per batch.
    """
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(max(8, 4 * cores)))
    ship_package(spark)
    return spark


def configure_streams(spark: SparkSession) -> None:
    """Apply the settings of file streams; they count for streams started from then on."""
    for key, value in STREAM_DEFAULTS.items():
        spark.conf.set(key, value)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one setting for a while.  A stream started meanwhile keeps it until it ends."""
    usual = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def build_session(app_name: str = "streamlake", master: str | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_local_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, named by ``spark.checkpoint.dir``.

    Only a single-machine session (``local`` master) without the setting gets a
    folder of its own, since there the driver's disk is every executor's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="streamlake-")
        root = _local_roots[sc.applicationId]
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for jobs that go over it several times."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/rdd-checkpoints"
    sc.setCheckpointDir(folder)
    return folder
