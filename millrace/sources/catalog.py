"""External catalog tables backed by directories of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources import files


def register_json_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Create an external table at ``path`` if missing. Raise if it exists at another location."""
    # The catalog would resolve a relative path against its warehouse directory.
    path = _qualify_path(spark, path)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="json", schema=schema)
        return
    metadata = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table})
    location_rows = metadata.filter("col_name = 'Location'").tail(1)
    if not location_rows or _qualify_path(spark, location_rows[0].data_type) != path:
        raise ValueError(f"{table} already exists and is not a table over {path}")


def refreshed_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and return the table, since Spark's cached file listing would miss new files."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, leaving its data files in place."""
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table; dropping it would delete its data"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
