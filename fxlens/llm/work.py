"""Intermediate results in the shared folder, so that lost executors cost a stage and not the whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlens.session import new_work_dir

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables written by one run of a job under the shared checkpoint folder.

    ``keep`` writes a DataFrame as compressed Parquet and reads it back, which
    cuts its lineage. ``drop`` removes a table that this run wrote and no longer
    needs; nothing else is ever removed. With ``free_shuffles`` Spark deletes the
    shuffle files behind a table as soon as it is written, not when the driver next
    collects garbage.
    """

    def __init__(self, spark: SparkSession, name: str, free_shuffles: bool = False):
        self.spark = spark
        self.free_shuffles = free_shuffles
        self.root = new_work_dir(spark, name)
        self.paths: dict[int, str] = {}
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        before = self.spark.conf.get(_FREE)
        self.spark.conf.set(_FREE, str(self.free_shuffles or before == "true").lower())
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_FREE, before)
        back = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(back)] = path
        return back

    def drop(self, *tables: DataFrame | None) -> None:
        for table in tables:
            path = self.paths.pop(id(table), None) if table is not None else None
            if path is None:
                continue
            jvm = self.spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
