"""Intermediate tables on shared storage, and size-checked broadcast hints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_folder

BROADCAST_BYTES = 16 * 2**20

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as Parquet files that survive executor loss.

    Unlike checkpoints, the files are compressed and support column pruning. Their temporary
    directory is deleted on exit, so results must be checkpointed inside the ``with`` block.
    """
    scratch_dir = new_run_folder(spark)
    table_ids = count()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {scratch_dir}")

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        fs.delete(hadoop_path, True)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the sum of ``row_bytes`` is at most ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the texts on the other side of the join. A larger DataFrame falls
    back to a shuffle join with the same result, where adaptive query execution handles skewed keys.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df
