"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from needscope.runtime import session_settings, new_work_dir

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDirectory:
    """A new folder below ``spark.checkpoint.dir``. Used in a ``with`` block, it is removed at the end."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_work_dir(spark, purpose)
        self._numbers = count()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` without cleaning up its files, because an operator's lazy result still reads them."""
    return ScratchDirectory(df.sparkSession, purpose).table(df)
