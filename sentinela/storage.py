"""Where jobs write their tables, and how a table gets a new version.

Tables are written under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  A write never replaces the folder it was
read from: every write goes to a fresh version folder, and readers take the
version they are handed.  This makes each write atomic from the reader's side
and lets a rerun after a lost executor simply write again.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


# Version folders that this process wrote, by their unique names.
_written: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When it is unset on a local master (tests, single-machine runs) a fresh
    folder is created and registered; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="sentinela-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Root under which job outputs are versioned: ``<checkpoint dir>/tables``."""
    d = shared_dir(spark)
    # The context appends a per-application folder to the configured path; keep
    # tables next to it so they outlive the application.
    return f"{os.path.dirname(d) if '/' in d else d}/tables"


def new_version_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    base = (root or tables_root(spark)).rstrip("/")
    return f"{base}/{table}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame, table: str, root: str | None = None, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written data."""
    spark = df.sparkSession
    path = new_version_path(spark, table, root)
    _written[os.path.basename(path)] = path
    df.write.format(fmt).mode("errorifexists").partitionBy(*partition_by).save(path)
    # With the schema given, a table without rows can be read back too.
    return spark.read.format(fmt).schema(df.schema).load(path)


def remove_version(version: DataFrame) -> None:
    """Delete the files of a table that ``write_version`` returned in this process, once nothing reads them any more."""
    spark = version.sparkSession
    for name in {os.path.basename(os.path.dirname(file)) for file in version.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
