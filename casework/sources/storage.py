"""Where jobs write: snapshots of the ledger and result tables under a shared work folder.

The work folder is the cluster's ``spark.checkpoint.dir``, so every executor sees it. Only
a local session without that setting gets a fresh temporary folder of its own. Each write is
a new snapshot folder; a snapshot counts as committed once Spark's job commit has written its
``_SUCCESS`` marker, which makes a finished write visible all at once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set one only when it is unset
    and the session is local."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="casework-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_snapshot(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Writes ``df`` as a new Parquet snapshot and returns it read back, which also cuts the
    lineage of a long chain of merges."""
    out = df.coalesce(n_files) if n_files else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Reuses the snapshot at ``path`` when committed, else writes ``df`` there; either way
    later plans start from a scan of the snapshot instead of re-deriving ``df``."""
    if committed(df.sparkSession, path):
        return df.sparkSession.read.parquet(path)
    return write_snapshot(df, path)


class SnapshotTable:
    """A table kept as numbered snapshot folders ``v00000``, ``v00001``, ...

    Readers take the newest committed version; a writer adds the next version, so replacing
    the table is atomic and an interrupted write leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        return [v for v in list_dirs(self.spark, self.path)
                if v.startswith("v") and committed(self.spark, f"{self.path}/{v}")]

    def current(self) -> str | None:
        v = self.versions()
        return f"{self.path}/{v[-1]}" if v else None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(cur)

    def replace(self, df: DataFrame, n_files: int | None = None) -> DataFrame:
        """Writes the next version and returns it read back."""
        taken = list_dirs(self.spark, self.path)
        nums = [int(v[1:]) for v in taken if v.startswith("v") and v[1:].isdigit()]
        nxt = f"{self.path}/v{(max(nums) + 1 if nums else 0):05d}"
        return write_snapshot(df, nxt, n_files)


def compact(spark: SparkSession, table_path: str, n_files: int | None = None,
            file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrites the current version of a snapshot table into few files as a new version, without
    changing its rows: ``n_files``, or as many as make files of about ``file_bytes``."""
    table = SnapshotTable(spark, table_path)
    if n_files is None:
        fs, p = _fs(spark, table.current())
        n_files = -(-fs.getContentSummary(p).getLength() // file_bytes) or 1
    return table.replace(table.read().repartition(n_files))
