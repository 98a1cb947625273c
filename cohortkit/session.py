"""Session helpers: recommended settings, table loading and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. Adaptive execution re-plans joins at run time
# (broadcasting sides that turn out small, splitting skewed partitions) and coalesces
# small shuffle partitions; ANSI mode makes bad casts fail instead of yielding nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortkit", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder, so it is never invented there.
    Only a local-mode session without the setting gets a fresh temporary folder, which is
    then also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cohortkit-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Tables:
    """Lazy access to the Parquet tables of one data folder: ``Tables(spark, d).omr``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # One lazy reader per table: files are listed and footers read once per job.
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and return the table read
    back, cutting the lineage for the steps that reuse it (and surviving executor loss,
    unlike a cache or a local checkpoint)."""
    path = work_path(df.sparkSession, name)
    # Stored under positional names: column names may differ only in case, which
    # Parquet writers refuse; the original names are restored on read.
    df.toDF(*[f"c{i}" for i in range(len(df.columns))]).write.parquet(path)
    return df.sparkSession.read.parquet(path).toDF(*df.columns)
