"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from spanlake.session import require_checkpoint_dir


def new_folder(df: DataFrame, label: str) -> str:
    """A path for files of this run that every executor can reach; nothing is there yet."""
    return f"{require_checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later stages then start from files that outlive any executor, and none of them runs the
    earlier plan again.  Unlike a checkpoint of rows, the files are columnar and compressed.
    """
    folder = new_folder(df, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
