"""Session construction and the shared work folder.

Jobs that write tables (post, volume, trend, quarantine, models, stream
checkpoints) put them under the folder the cluster names in
`spark.checkpoint.dir`. Only a local session without that setting gets a
fresh folder of its own, so nothing lands on an executor's local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app: str = "postwatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    and splits skewed join partitions (one author or one original post may
    carry a large share of all rows). Time stays in UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: A session setting: the number of partitions that scans are dealt to. Useful
#: where few large row groups would leave most cores idle; unset, scans keep
#: their own splits.
SCAN_PARTITIONS = "postwatch.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan to the number of partitions that the session asks for, if any."""
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def _configured_root(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from `spark.checkpoint.dir`. A local session without the setting gets
    a new folder of its own, which also becomes its RDD checkpoint folder; a
    cluster session without it is an error.
    """
    root = _configured_root(spark)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="postwatch-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path no earlier run used, under the shared root (not created)."""
    return f"{shared_root(spark)}/postwatch/{name}-{uuid.uuid4().hex[:12]}"
