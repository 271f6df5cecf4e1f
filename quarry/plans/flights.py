"""Flight records in pipe-separated text whose fields hold unquoted commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import scan_delimited

FLIGHTS_SCHEMA = "FlightDate date, UniqueCarrier string, OriginCityName string, DestCityName string"


def load_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the records with their declared types; commas inside fields stay data."""
    return scan_delimited(spark, path, sep="|", schema=FLIGHTS_SCHEMA)
