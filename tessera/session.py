"""Session settings and shared folders.

Jobs never pick a machine-local temporary folder: checkpoints and job
outputs go below the folder the cluster names in ``spark.checkpoint.dir``,
or, when that is unset, below the session's warehouse folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; UTC keeps every rendered timestamp stable.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Let small shuffles fan out over all cores instead of one task;
        # large shuffles are far above this floor and are unaffected.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :func:`recommended_conf`."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**recommended_conf(), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _strip_slash(configured)
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/_tessera"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


@dataclass(frozen=True)
class Workspace:
    """A fresh folder and table-name prefix for one run of one job.

    Outputs of a run stay in place: the DataFrames a job returns are lazy
    and read them back.
    """

    root: str
    prefix: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.prefix}_{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    run = uuid.uuid4().hex[:12]
    return Workspace(root=f"{shared_root(spark)}/runs/{job}-{run}", prefix=f"{job}_{run}")


def register_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Expose ``{folder}/{name}.parquet`` as temporary views named ``name``,
    so the tables can be queried with ``spark.sql`` by name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one input table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{_strip_slash(folder)}/{name}.parquet")


def reliable_checkpoint(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    A plain ``checkpoint()`` runs the plan once to count and again to write;
    persisting first lets the write reuse the computed blocks. The result
    reads from the checkpoint files, so its lineage is cut and it survives
    the loss of the executors that computed it.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
