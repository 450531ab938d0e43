"""Read the corpus tables: `documents`, `labels`, `pages` and `embeddings`."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.distribution import ensure_parallelism


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{base_path}/{table_name}.parquet"))
