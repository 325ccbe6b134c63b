"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.skew import estimated_bytes

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

_REPARTITION_SIZE_RANGE = range(2**21, 2**30)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` with its declared schema.

    Text processing is expensive, so a medium-sized table with fewer files than cores is repartitioned across all cores.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) in _REPARTITION_SIZE_RANGE
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, df.columns[0])
    return df
