"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS_CONF = "tidemark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
HISTORY_BUCKETS_CONF = "tidemark.historyBuckets"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def hot_key_rows(spark: SparkSession) -> int:
    """Rows above which one key is split into several ordered slices."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def history_buckets(spark: SparkSession) -> int:
    """Buckets of a continuously maintained history (default: the shuffle
    partitions); a batch rewrites only the buckets its products fall in, so
    more buckets mean smaller rewrites and more folders per version."""
    default = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(spark.conf.get(HISTORY_BUCKETS_CONF, default))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables written by jobs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local session without one gets
    a fresh temporary folder, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their tables there"
        )
    path = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, below the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that steps that share it don't each build it again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidemark`` importable in Python workers, once per application.

    Operators that run Python inside tasks call this. The package is zipped
    on the driver and handed to ``SparkContext.addPyFile``, which serves it
    to every executor, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "tidemark"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tidemark"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
