"""Intermediate tables in the shared storage folder.

Every job cuts its lineage by writing Parquet under the shared storage root, so a
lost executor costs a re-read and not a recomputation.  A ``Scratch`` removes
only folders that it created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsight.session import fresh_folder


class Scratch:
    """A new folder for the intermediate tables of one job run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_folder(spark, name)

    def path(self, name: str) -> str:
        """A path in this run's folder that no earlier call has returned."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete the files behind a table that ``store`` returned."""
        jvm = self.spark._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        files = root.getFileSystem(conf)
        mine = files.makeQualified(root).toUri().getPath() + "/"
        for folder in {name.rsplit("/", 1)[0] for name in df.inputFiles()}:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            if path.toUri().getPath().startswith(mine):
                files.delete(path, True)


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a document table, null texts as empty texts."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
