"""Where jobs put the tables they produce.

Jobs write new table versions to fresh folders under the cluster's shared
folder (``spark.checkpoint.dir``), never over their inputs. Reading the
published tables back also cuts the lineage, so a lost executor recomputes
from the written files rather than from the whole plan.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import TABLES
from tillroll.sources.io import read_written, write_tables
from tillroll.tables import ShopTables


#: Bytes that one task reads from files and from a shuffle. Sorted keys take little room there, but fifty times as much in memory.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


@contextlib.contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Deal what runs here out in small tasks; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    for name, value in SMALL_TASKS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; a cluster
    session without one is refused, since a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved as a Parquet table in the shared folder.

    Used where one intermediate result feeds several outputs, so each reads
    the saved rows instead of recomputing the plan, and a lost executor
    recomputes from the saved files rather than the whole lineage. Writing a
    table takes one job, where an RDD checkpoint computes its input twice.
    """
    spark = df.sparkSession
    target = fresh_location(spark, "stage")
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's output."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tillroll/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def publish(tables: ShopTables, names: list[str], job: str,
            extras: dict[str, DataFrame] | None = None) -> ShopTables:
    """Write the changed tables to a new location and return the bundle read back from it.

    ``extras`` are written beside them in the same switch-over, for example
    the refused changes of a feed with their reasons.
    """
    spark = tables[names[0]].sparkSession
    target = fresh_location(spark, job)
    frames = {n: tables[n] for n in names}
    frames.update(extras or {})
    write_tables(frames, target)
    return tables.replace(**{n: read_written(spark, target, n, TABLES[n]) for n in names})
