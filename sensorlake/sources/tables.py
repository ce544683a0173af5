"""Readers for a folder of exported tables, each stored as a ``<name>.parquet`` file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas


@dataclass(frozen=True)
class Tables:
    """Lazy scans of the tables in ``folder``, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _read_documents(
        self, name: str, schema: StructType, partition_key: str
    ) -> DataFrame:
        """Read a table of JSON documents, repartitioning if it has fewer partitions than cores.

        JSON compresses so well that a few input splits can take minutes to parse.
        """
        df = self._read(name, schema)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores, partition_key)
            if df.rdd.getNumPartitions() < num_cores
            else df
        )

    @property
    def stations(self) -> DataFrame:
        """The source's station directory."""
        return self._read("stations", schemas.STATIONS)

    @property
    def sensors(self) -> DataFrame:
        """The source's sensor catalogue."""
        return self._read("sensors", schemas.SENSORS)

    @property
    def pollutants(self) -> DataFrame:
        """Each pollutant's unit and daily limit."""
        return self._read("pollutants", schemas.POLLUTANTS)

    @property
    def areas(self) -> DataFrame:
        """Circular areas in which users search for stations."""
        return self._read("search_areas", schemas.SEARCH_AREAS)

    @property
    def responses(self) -> DataFrame:
        """Recorded answers to "latest readings of this station"."""
        return self._read_documents(
            "station_responses", schemas.RESPONSES, "response_id"
        )

    @property
    def feed(self) -> DataFrame:
        """The source's reading history: typed, nested and not validated."""
        return self._read("source_readings", schemas.SOURCE_READINGS)

    @property
    def landing_files(self) -> DataFrame:
        """An archive of the landing files written by collectors, one row per file."""
        return self._read_documents("landing_files", schemas.LANDING_FILES, "file_path")

    @property
    def bronze(self) -> DataFrame:
        """Landed readings with unparsed timestamp strings."""
        return self._read("bronze_readings", schemas.BRONZE)

    @property
    def gold(self) -> DataFrame:
        """Merged readings. The key is not enforced, so it may be null or duplicated."""
        return self._read("gold_readings", schemas.GOLD)

    @property
    def stops(self) -> DataFrame:
        """Public transport stops."""
        return self._read("transit_stops", schemas.TRANSIT_STOPS)

    @property
    def counts(self) -> DataFrame:
        """Reported boardings per stop and hour."""
        return self._read("transit_counts", schemas.TRANSIT_COUNTS)
