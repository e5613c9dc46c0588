"""Named Parquet tables and the shared folder jobs write into."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that they
    survive the loss of any executor.  When the setting is absent and
    Spark runs in local mode (tests, a laptop), a private folder is
    created and installed as the checkpoint folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tablelens-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", base)
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tablelens/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    Later passes read the copy, and Spark knows its size when it plans a join.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it, for tasks that write files of their own."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
