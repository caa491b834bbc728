"""Session-level helpers: the shared work folder, table materialisation and lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, correction logs and stream state are written below it, so they survive the loss of
    an executor. The setting must point at storage every executor can reach.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the work folder, unique for this call."""
    return f"{work_dir(spark)}/smudge/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder below the work folder and return the table read back.

    This cuts lineage (the read-back plan starts at the files) and keeps the result when executors are lost.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.format(fmt).mode("errorifexists").save(path)
    return spark.read.format(fmt).load(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir``; used between rounds of iterative jobs."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that it names; a store that can't be reached is an error."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def finished_parts(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The subfolders ``name=<number>`` of ``path`` whose write was completed, by number; none without the folder."""
    if not folder_exists(spark, path):
        return {}
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = {}
    for entry in p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p):
        part = entry.getPath().getName()
        if part.startswith(f"{name}=") and folder_exists(spark, f"{path}/{part}/_SUCCESS"):
            found[int(part.split("=")[1])] = f"{path}/{part}"
    return dict(sorted(found.items()))
