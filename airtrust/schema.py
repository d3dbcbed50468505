"""Schemas, key columns and constants shared by every stage."""

# Pollutants that are normalized to one canonical unit, and that unit (with the micro sign, U+00B5).
POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co")
CANONICAL_UNIT = "µg/m³"

# Each daily archive file is due within this many hours of the end of the local day.
DELIVERY_SLA_HOURS = 72

# The columns of a daily archive file, in their usual order.
RAW_COLUMNS = (
    "location_id",
    "sensors_id",
    "location",
    "datetime",
    "lat",
    "lon",
    "parameter",
    "units",
    "value",
)

SILVER_SCHEMA = (
    "location_id bigint, sensor_id bigint, location_name string, datetime_utc timestamp, "
    "lat double, lon double, parameter string, value double, unit string, local_date date"
)

# Data-health metrics computed per station, parameter and day.
METRICS = (
    "readings_received",
    "readings_expected",
    "missing_rate",
    "null_rate",
    "negative_count",
    "max_stuck_run",
    "value_variance",
    "file_lateness_hours",
    "schema_changed",
)

# The archive lists file versions in numbered deliveries; version_id is unique only within a delivery.
VERSION_KEYS = ["delivery", "version_id"]
VERSION_SCHEMA = "delivery int, version_id bigint, location_id bigint, file_date date, published_at timestamp"

FILE_KEYS = ["location_id", "file_date"]
LOCATION_DAY_KEYS = ["location_id", "local_date"]
SERIES_KEYS = ["location_id", "parameter"]
SENSOR_KEYS = ["location_id", "parameter", "sensor_id"]
STATION_DAY_KEYS = ["location_id", "parameter", "local_date"]
REGION_DAY_KEYS = ["region_id", "parameter", "local_date"]

# Features and alerts apply to either a station or a region: scope is the entity type and scope_id its identifier.
SCOPED_DAY_KEYS = ["scope", "scope_id", "parameter", "local_date"]
