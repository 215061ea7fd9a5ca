"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be on shared storage.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "kfoodtext", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trial runs and tests, with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, set as the context's checkpoint folder; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder; jobs write their tables there"
        )
    root = tempfile.mkdtemp(prefix="kfoodtext-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/kfoodtext/{label}-{uuid.uuid4().hex[:12]}"


def ship_library_by_value() -> None:
    """Pickle this package's functions by value when they are sent to Python workers.

    Python workers then need no copy of the package on their path; only its
    third-party imports (pyarrow, pandas, numpy) must be installed there.
    """
    from pyspark import cloudpickle

    import kfoodtext

    cloudpickle.register_pickle_by_value(kfoodtext)


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame over the cluster's cores before heavy per-row work.

    An input read in fewer partitions than the cluster has cores would leave
    some idle; it is dealt round-robin into one partition per core, which
    shuffles it whole. An input with more partitions than that is returned
    unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
