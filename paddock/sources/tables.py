"""The raw source tables: declared schemas and readers.

Each source is one Parquet file (or folder) named after the table inside a data
folder.  Reads always pass the declared schema, so no job pays for inference and
a changed file layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, DT = T.LongType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RACE_RESULTS = _schema(
    ("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", S),
    ("grid", L), ("position", S), ("positionText", S), ("positionOrder", L), ("points", D),
    ("laps", L), ("time", S), ("milliseconds", S), ("fastestLap", S), ("rank", S),
    ("fastestLapTime", S), ("fastestLapSpeed", S), ("statusId", L),
)

PIT_STOPS = _schema(
    ("raceId", L), ("driverId", L), ("stop", L), ("lap", L), ("time", S), ("duration", S),
    ("milliseconds", L),
)

CONSTRUCTOR_STANDINGS = _schema(
    ("constructorStandingsId", L), ("raceId", L), ("constructorId", L), ("points", D),
    ("position", L), ("positionText", S), ("wins", L),
)

RACES = _schema(
    ("raceId", L), ("year", L), ("round", L), ("circuitId", L), ("name", S), ("date", DT),
    ("time", S), ("url", S),
)

DRIVERS = _schema(
    ("driverId", L), ("driverRef", S), ("number", S), ("code", S), ("forename", S),
    ("surname", S), ("dob", DT), ("nationality", S), ("url", S),
)

FINISH_STATUS = _schema(("statusId", L), ("status", S))

# Pit stops as the feed delivered them; later deliveries have larger ids.
STOP_DELIVERIES = T.StructType([T.StructField("feedRowId", L, True), T.StructField("deliveryId", L, True), *PIT_STOPS.fields])

SCHEMAS: dict[str, T.StructType] = {
    "race_results": RACE_RESULTS,
    "pit_stops": PIT_STOPS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
    "races": RACES,
    "drivers": DRIVERS,
    "finish_status": FINISH_STATUS,
}

SOURCE_NAMES = tuple(SCHEMAS)
SCHEMAS["stop_deliveries"] = STOP_DELIVERIES

# The key of each source; rows repeating a key with other values are conflicts.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "race_results": ("resultId",),
    "pit_stops": ("raceId", "driverId", "stop"),
    "constructor_standings": ("raceId", "constructorId"),
    "races": ("raceId",),
    "drivers": ("driverId",),
}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


class Sources:
    """Lazy access to the raw tables in one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)
