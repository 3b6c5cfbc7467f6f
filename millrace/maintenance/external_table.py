"""Manage an external table as new files arrive in its landing folder."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_literal_df
from millrace.schemas import ENERGY_READINGS
from millrace.sources import catalog
from millrace.sources.json_folder import LAYOUTS

_HISTORY_SCHEMA = "stage string, row_count long, keyed_rows long, last_time long"


def create_table(spark: SparkSession, feed: str, folder: str, table: str) -> None:
    """Register an external table over a feed's landing folder, with both names of each field."""
    catalog.register_json_table(spark, table, folder, LAYOUTS[feed].line_schema)


@dataclass
class ExternalReadingsTable:
    """An external JSON Lines table that records statistics after each create or refresh."""

    spark: SparkSession
    table: str
    folder: str
    _stages: list[tuple] = field(default_factory=list, init=False, repr=False)

    def create(self) -> None:
        """Register the table over the files currently in the folder."""
        catalog.register_json_table(
            self.spark, self.table, self.folder, ENERGY_READINGS
        )
        self._note(
            "recreated" if self._stages else "created", self.spark.table(self.table)
        )

    def refresh(self) -> None:
        """Refresh the table to pick up files written directly to its folder."""
        self._note("refreshed", catalog.refreshed_table(self.spark, self.table))

    def drop(self) -> None:
        """Drop the table if it exists, keeping its data files."""
        catalog.drop_external_table(self.spark, self.table)

    def history(self) -> DataFrame:
        """Return the row count, non-null key count and latest read time recorded at each stage."""
        return create_literal_df(self.spark, self._stages, _HISTORY_SCHEMA)

    def _note(self, stage: str, df: DataFrame) -> None:
        stats = df.selectExpr("count(*)", "count(meter_key)", "max(read_time)").first()
        self._stages.append((stage, *stats))
