"""Session helpers: a local session for trying the library, and stored intermediate tables."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# With this setting Spark removes a query's shuffle files when it ends, not when the driver next collects garbage.
_REMOVE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app_name: str = "tillsight", cores: int = 8, shuffle_partitions: int | None = None,
                  **conf: str) -> SparkSession:
    """A local session with AQE on and the web UI off (for trying the library and for tests)."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
         .config("spark.sql.session.timeZone", "UTC"))
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in one process on this machine."""
    master = spark.conf.get("spark.master", "")
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    A local session without the setting gets one temporary folder for the
    whole process.  On a cluster the setting is required: a machine-local
    folder would not be seen by the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not is_local(spark):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return _own_dir()


@functools.cache
def _own_dir() -> str:
    return tempfile.mkdtemp(prefix="tillsight-stage-")


class Workspace:
    """Intermediate tables of one job, written as Parquet to the shared checkpoint folder.

    A stored table survives the loss of executors, is read column by column
    and cuts the lineage of everything built on it.  ``drop`` removes tables
    that later steps no longer read; used as a context manager, the workspace
    removes all of its tables when the job ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tillsight-stage/{uuid.uuid4().hex}"
        self._stored: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the stored rows; the write's shuffle files go at once."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        before = self.spark.conf.get(_REMOVE_SHUFFLES_CONF, "false")
        self.spark.conf.set(_REMOVE_SHUFFLES_CONF, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_REMOVE_SHUFFLES_CONF, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._stored[id(stored)] = (stored, path)
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables returned by :meth:`keep`."""
        for df in tables:
            _, path = self._stored.pop(id(df))
            self._delete(path)

    def keep_only(self, *tables: DataFrame) -> None:
        """Remove every table but these, which the caller goes on reading."""
        kept = {id(df) for df in tables}
        self.drop(*(df for key, (df, _) in list(self._stored.items()) if key not in kept))

    def close(self) -> None:
        """Remove every table of this workspace."""
        self._stored.clear()
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def small_result(df: DataFrame) -> DataFrame:
    """A result of few rows as a table of its own, so that the stored tables it was made from can go."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Store a result that is read several times; see :class:`Workspace`."""
    return Workspace(df.sparkSession).keep(df)
