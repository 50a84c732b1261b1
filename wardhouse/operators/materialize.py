"""Materialising small intermediate results and choosing join sides by size.

Small derived tables (the dimensions) are written once to the cluster's shared
folder (``spark.checkpoint.dir``) so that later joins read a fixed, counted
result instead of re-deriving it, and so that a lost executor never forces
their lineage to be recomputed with different surrogate ids.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a derived table that joins broadcast on purpose: about
# 100 MB at a few hundred bytes per dimension row.  The dimensions stay in
# the thousands; beyond this the planner chooses by the stored file size
# (its own broadcast threshold) or falls back to a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Uses the SparkContext checkpoint folder or ``spark.checkpoint.dir``.  Only
    a local session without either gets a fresh private temporary folder; on a
    cluster a machine-local folder would be wrong, so that case raises.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext: only the setting counts.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="wardhouse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def published_root(spark: SparkSession, kind: str) -> str:
    """Where jobs publish their tables unless told otherwise: the same folder in every session.

    It lies in the folder that ``spark.checkpoint.dir`` names; a session without that setting has its own.
    """
    try:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        configured = None  # a remote session: the setting is what shared_dir returns
    return os.path.join(configured or shared_dir(spark), kind)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared folder and returns the stored copy.

    One job computes and writes it (a reliable ``checkpoint`` would compute
    it twice), the stored copy cuts the lineage, and its Parquet footers give
    the planner and ``count`` its size without recomputing anything.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks an already materialised table for broadcast when its row count is within bounds.

    The count is cheap because ``df`` is stored; beyond the bound the join is
    left to the planner (sort-merge or adaptive conversion).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def run_concurrently(steps: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Runs independent Spark actions from parallel driver threads and returns their results by name.

    Independent jobs (the five dimension builds) then share the cluster's
    task slots instead of queueing behind each other's small final stages.
    The threads are PySpark's ``InheritableThread``, which carries the
    caller's job properties and releases its JVM thread when done.  An error
    in any step is raised once all steps have finished.
    """
    results: dict[str, object] = {}
    errors: list[BaseException] = []

    def run(name: str, step: Callable[[], object]) -> None:
        try:
            results[name] = step()
        except BaseException as e:
            errors.append(e)

    threads = [InheritableThread(target=run, args=(name, step)) for name, step in steps.items()]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return {name: results[name] for name in steps}
