"""Read tables from a data directory, each stored as a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, row_ids: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    ``row_ids`` adds a ``row_id`` hashed from the file metadata and row index. It is deterministic
    and distinguishes duplicate rows without a shuffle. See also ``identity.with_row_ids``.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    if row_ids:
        metadata_columns = (
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.row_index",
        )
        df = df.withColumn("row_id", F.xxhash64(*metadata_columns))
    return df
