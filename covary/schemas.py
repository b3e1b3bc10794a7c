"""Declared schemas of the inputs and of the dataset kinds.

Inputs are read with these schemas instead of inference, so types never change
downstream: a column of another type fails, a missing one reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENT_REPORTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_number", T.StringType()),
        T.StructField("incident_datetime", T.TimestampNTZType()),
        T.StructField("incident_date", T.DateType()),
        T.StructField("incident_time", T.StringType()),
        T.StructField("incident_year", T.IntegerType()),
        T.StructField("incident_day_of_week", T.StringType()),
        T.StructField("report_datetime", T.TimestampNTZType()),
        T.StructField("incident_code", T.StringType()),
        T.StructField("incident_category", T.StringType()),
        T.StructField("incident_subcategory", T.StringType()),
        T.StructField("incident_description", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("intersection", T.StringType()),
        T.StructField("cnn", T.LongType()),
        T.StructField("police_district", T.StringType()),
        T.StructField("analysis_neighborhood", T.StringType()),
        T.StructField("supervisor_district", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("report_type_code", T.StringType()),
        T.StructField("report_type_description", T.StringType()),
        T.StructField("filed_online", T.BooleanType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("data_as_of", T.TimestampNTZType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("request_offset", T.LongType()),
        T.StructField("request_limit", T.IntegerType()),
        T.StructField("where_clause", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STATION_DAILY = T.StructType(
    [
        T.StructField("STATION", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("DATE", T.StringType()),
        T.StructField("PRCP", T.DoubleType()),
        T.StructField("RAIN", T.StringType()),
        T.StructField("TAVG", T.DoubleType()),
        T.StructField("TMAX", T.DoubleType()),
        T.StructField("TMIN", T.DoubleType()),
        T.StructField("area_id", T.LongType()),
    ]
)

WEATHER_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

TABLES = {
    "incident_reports": INCIDENT_REPORTS,
    "feed_pages": FEED_PAGES,
    "station_daily": STATION_DAILY,
    "weather_pages": WEATHER_PAGES,
    "export_files": EXPORT_FILES,
}

# One record of the paged incident feed.  Every value arrives as JSON text
# except ``point``, a GeoJSON object kept as raw JSON.
FEED_RECORD = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "row_id",
            "incident_id",
            "incident_number",
            "incident_datetime",
            "incident_date",
            "incident_time",
            "incident_year",
            "report_datetime",
            "incident_code",
            "incident_category",
            "incident_subcategory",
            "incident_description",
            "resolution",
            "police_district",
            "latitude",
            "longitude",
            "point",
            "data_as_of",
        ]
    ]
)

# Names of the daily weather series scraped from monthly history pages: the
# seven tables of a page in order, and the sub-columns they carry.
PAGE_MEASURES = ["time", "temp", "dew_point", "humidity", "wind_speed", "pressure", "precipitation"]
SERIES_B_COLUMNS = [
    "temp_max", "temp_avg", "temp_min",
    "dew_point_max", "dew_point_avg", "dew_point_min",
    "humidity_max", "humidity_avg", "humidity_min",
    "wind_speed_max", "wind_speed_avg", "wind_speed_min",
    "pressure_max", "pressure_avg", "pressure_min",
    "precipitation_total",
]

# Dataset kinds, tried in this order; a file is the first kind whose
# required field names it all holds (case-sensitive, extra fields allowed).
DATASET_KINDS = [
    ("series_a", ["STATION", "NAME", "DATE", "PRCP", "RAIN", "TAVG", "TMAX", "TMIN"]),
    ("series_b", ["date", "temp_avg", "dew_point_avg", "humidity_avg", "wind_speed_avg", "pressure_avg"]),
    ("events", ["incident_id", "incident_datetime", "incident_category", "resolution", "police_district"]),
    ("panel", ["day", "event_count", "flag", "reading_a", "reading_b", "reading"]),
]

# Declared types a recognised file is conformed to; fields not listed stay text.
KIND_TYPES = {
    "series_a": {"PRCP": T.DoubleType(), "TAVG": T.DoubleType(), "TMAX": T.DoubleType(), "TMIN": T.DoubleType()},
    "series_b": {"date": T.DateType(), **{c: T.DoubleType() for c in SERIES_B_COLUMNS}},
    "events": {"incident_id": T.LongType(), "incident_datetime": T.TimestampNTZType()},
    "panel": {
        "day": T.DateType(),
        "event_count": T.LongType(),
        "reading_a": T.DoubleType(),
        "reading_b": T.DoubleType(),
        "reading": T.DoubleType(),
    },
}
