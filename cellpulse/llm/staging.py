"""Writing an intermediate result once, so that later steps read it instead of redoing it."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellpulse.sources.lake import new_run_root, setting


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    The files outlive a lost executor, cut the lineage, and let later steps read
    only the columns they need.
    """
    path = new_run_root(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, most: int):
    """Python workers get at most so many rows at a time in what runs inside the block, so long texts take less memory."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", most):
        yield


def table(spark, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
