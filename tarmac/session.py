"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "tarmac", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and laptops; clusters bring their own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "12g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    # A local session has no shared folder of its own; give it a fresh scratch one.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tarmac-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster the folder is named by ``spark.checkpoint.dir`` (a shared file system) and
    is used as it is. Only a session without one, as in a local test, gets a scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tarmac-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tarmac`` importable on the workers of a session that lacks it.

    Clusters normally install the package or pass it with ``--py-files``; this helper
    zips the package the driver imported and registers it with ``addPyFile``, once per
    application. Jobs that run Python on the workers call it before they start.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tarmac-pkg-"), "tarmac.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for a written table."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table of its own under the shared checkpoint folder.

    Like a checkpoint it cuts the lineage, but wide rows take a fraction of the space, later jobs read
    only the columns they need, and the planner knows the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Rows that one task groups at most, unless more of them share a key.
ROWS_PER_TASK = 1_250_000


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over as many tasks as its size asks for.

    The number of shuffle partitions is fixed and small ones are merged, so the memory of a task that groups
    rows would grow with the table. Grouping by these columns, or by more, needs no further shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, -(-df.count() // ROWS_PER_TASK)), *columns)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    files, hadoop_path = file_system(spark, path)
    return files.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file, or the list of files of a folder, last changed (milliseconds)."""
    files, hadoop_path = file_system(spark, path)
    return files.getFileStatus(hadoop_path).getModificationTime()
