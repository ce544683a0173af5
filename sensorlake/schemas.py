"""Schemas for the data lake layers and their supporting tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# A reading's natural key and its coordinate columns.
READING_KEY = ["location_id", "sensor_id", "utc_timestamp"]
POSITION_COLUMNS = ["latitude", "longitude"]

FLAT_READING = _build_struct(
    location_id=LongType(),
    sensor_id=LongType(),
    measurement_value=DoubleType(),
    utc_timestamp=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
BRONZE = _build_struct(*FLAT_READING, batch_id=StringType())
SILVER = _build_struct(
    *BRONZE, timestamp_casted=TimestampType(), ingest_date=DateType()
)
GOLD = _build_struct(
    location_id=LongType(),
    sensor_id=LongType(),
    measurement_value=DoubleType(),
    utc_timestamp=TimestampType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    ingest_date=DateType(),
    last_updated=TimestampType(),
)
REJECTED_ITEMS = _build_struct(
    response_id=LongType(),
    item_index=IntegerType(),
    run_ts=TimestampType(),
    reasons=StringType(),
    item=StringType(),
)
LEDGER = _build_struct(
    run_ts=TimestampType(),
    accepted=LongType(),
    rejected=LongType(),
    unreadable=LongType(),
    inserted=LongType(),
)

STATIONS = _build_struct(
    location_id=LongType(),
    station_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    utc_offset_min=IntegerType(),
    is_monitor=BooleanType(),
)
SENSORS = _build_struct(
    sensor_id=LongType(), location_id=LongType(), pollutant=StringType()
)
POLLUTANTS = _build_struct(
    pollutant=StringType(), unit=StringType(), daily_limit=DoubleType()
)
SEARCH_AREAS = _build_struct(
    area_id=LongType(),
    area_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    radius_m=IntegerType(),
)
RESPONSES = _build_struct(
    response_id=LongType(),
    run_ts=TimestampType(),
    location_id=LongType(),
    http_status=IntegerType(),
    body=StringType(),
)
SOURCE_READINGS = _build_struct(
    locations_id=LongType(),
    sensors_id=LongType(),
    datetime=_build_struct(utc=StringType(), local=StringType()),
    value=DoubleType(),
    coordinates=_build_struct(latitude=DoubleType(), longitude=DoubleType()),
)
LANDING_FILES = _build_struct(
    file_path=StringType(), landed_at=TimestampType(), content=StringType()
)
TRANSIT_STOPS = _build_struct(
    stop_id=LongType(),
    stop_name=StringType(),
    transport_mode=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
TRANSIT_COUNTS = _build_struct(
    stop_id=LongType(),
    hour_start=TimestampType(),
    boardings=IntegerType(),
    reported_at=TimestampType(),
)
