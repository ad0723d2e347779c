"""Stored Parquet tables and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and report exports of the jobs in this
    package live below it, so they survive the loss of any executor. The
    setting must name a folder every node can reach (HDFS, S3, a shared mount).
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
        "(for example hdfs:///checkpoints) before running jobs that keep state"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{shared_work_dir(spark)}/meteoflux/{job}/{uuid.uuid4().hex}"
