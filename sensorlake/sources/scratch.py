"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results survive executor loss and are deleted when the application that created them exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import with_shuffle_cleanup, is_local, with_batch_tuning
from sensorlake.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder under the checkpoint root and return its path."""
    path = f"{get_checkpoint_root(spark)}/{label}-{uuid4().hex}"
    folders.make_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and return a scan of the stored result, truncating its lineage."""
    return _write_and_read_back(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows"
    )


@dataclass(frozen=True)
class Workspace:
    """A scratch folder for the intermediate results of one step."""

    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this workspace. See :func:`materialize`."""
        return _write_and_read_back(df, f"{self.folder}/{uuid4().hex}")

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``, so that grouping or joining on it needs no shuffle."""
        spark = df.sparkSession
        table = f"scratch_{uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        # Bucketing requires a catalog table. The scan keeps its bucketing after the table is dropped.
        df.write.bucketBy(min(num_buckets, max_buckets), key).saveAsTable(
            table, "parquet", path=f"{self.folder}/{table}"
        )
        bucketed_df = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return bucketed_df


@contextmanager
def temporary_workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted when the ``with`` block exits, for results too large to retain."""
    with folders.temporary_folder(
        spark, get_checkpoint_root(spark), label
    ) as folder, with_shuffle_cleanup(spark):
        yield Workspace(folder)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with with_batch_tuning(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
