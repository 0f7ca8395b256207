"""Readers for the tables in a corpus directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if its partitions would use at most half the cores."""
    docs = read_table(spark, corpus_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores)
        if 2 * docs.rdd.getNumPartitions() <= n_cores
        else docs
    )
