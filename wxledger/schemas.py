"""Column names and types of the raw reports, the hourly fact table and the catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 hourly measures requested from the observation archive, in the column
# order of a raw report file, with the type each is stored as.
MEASURE_TYPES: dict[str, str] = {
    "HourlyAltimeterSetting": "double",
    "HourlyDewPointTemperature": "bigint",
    "HourlyDryBulbTemperature": "bigint",
    "HourlyPrecipitation": "double",
    "HourlyPressureChange": "double",
    "HourlyPressureTendency": "bigint",
    "HourlyRelativeHumidity": "bigint",
    "HourlySeaLevelPressure": "double",
    "HourlyStationPressure": "double",
    "HourlyVisibility": "double",
    "HourlyWetBulbTemperature": "bigint",
    "HourlyWindDirection": "bigint",
    "HourlyWindGustSpeed": "bigint",
    "HourlyWindSpeed": "bigint",
}
MEASURES: list[str] = list(MEASURE_TYPES)
WHOLE_NUMBER_MEASURES: list[str] = [m for m, t in MEASURE_TYPES.items() if t == "bigint"]

# Report types that carry hourly observations: synoptic, routine and special.
HOURLY_REPORT_TYPES: list[str] = ["FM-12", "FM-15", "FM-16"]

# Header of a raw report file: identity columns, then the measures.
REPORT_HEADER: list[str] = ["STATION", "DATE", "REPORT_TYPE", "SOURCE", *MEASURES]

# Raw reports as landed: file id and line number, then the header columns as text.
RAW_SCHEMA = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REPORT_HEADER]
)

# Stored hourly facts, unique on (station, station_name, date).
HOURLY_KEY: list[str] = ["station", "station_name", "date"]
HOURLY_COLUMNS: list[str] = ["station", "station_name", "date", "report_type", "source"] + [
    m.lower() for m in sorted(MEASURES, key=str.lower)
]
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
    + [
        T.StructField(m.lower(), T.DoubleType() if MEASURE_TYPES[m] == "double" else T.LongType())
        for m in sorted(MEASURES, key=str.lower)
    ]
)

# Station catalog rows parsed from a station list.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("awsmsc", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("list_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

# Typed 15-minute meter interval rows.
INTERVAL_COLUMNS: list[str] = [
    "path", "line_no", "meter_id", "month", "usage_date", "start_time", "end_time", "kwh", "read_kind", "flow",
]
# Text columns of a meter interval file, by name.
INTERVAL_TEXT_COLUMNS: list[str] = ["meter_id", "usage_date", "start_time", "end_time", "kwh", "read_kind", "flow"]
