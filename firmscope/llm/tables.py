"""Column types and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.sources.tables import table_path

# Types of the columns that jobs depend on. Embeddings keep their stored precision.
COLUMN_TYPES = {
    "documents": {"doc_id": "bigint", "text": "string", "source": "string"},
    # Human-annotated labels (0 or 1) for a subset of the documents.
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "embeddings": {"vec_id": "bigint"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table from ``data_dir``, casting those listed in ``COLUMN_TYPES``."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    return df.withColumns(
        {
            column: F.col(column).cast(dtype)
            for column, dtype in COLUMN_TYPES[table_name].items()
        }
    )
