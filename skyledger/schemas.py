"""Input table schemas, and constants for the input and output formats."""

FILES = "file_id BIGINT, fetched_at TIMESTAMP, file_name STRING, body STRING"
LISTINGS = "folder_url STRING, fetched_at TIMESTAMP, status INT, html STRING"
POINTS = "measurement STRING, field STRING, ts TIMESTAMP, value DOUBLE"
STATIONS = (
    "station_id BIGINT, wsi STRING, gh_id STRING, full_name STRING, "
    "x DOUBLE, y DOUBLE, elevation DOUBLE"
)
MEASUREMENTS = "resolution STRING, measurement_id BIGINT, abbreviation STRING, name STRING, unit STRING"
LINKS = "station_id BIGINT, resolution STRING, measurement_id BIGINT"

SERIES_KEY = ("measurement", "field")
POINT_KEY = ("measurement", "field", "ts")
MEASUREMENT_KEY = ("resolution", "measurement_id")
LINK_KEY = ("station_id", "resolution", "measurement_id")
FILE_ORDER = ("file_id", "pos")

MEASUREMENT_TEXT_COLUMNS = ("abbreviation", "name", "unit")
DESCRIPTOR_COLUMNS = ("abbreviation", "name", "unit", "height")

# File sources: validated monthly files, unvalidated current-day files, or metadata snapshots.
ARCHIVE = "archive"
FEED = "feed"
METADATA = "metadata"

# Resolution tags in the metadata, and the folder in which each kind of data file is published.
RESOLUTIONS = ("10M", "1H", "DLY")
KIND_FOLDERS = {"10m": "10min", "1h": "1hour", "dly": "daily"}

# Station attributes mapped to their header names in the source files.
TEXT_ATTRIBUTES = {"gh_id": "GH_ID", "full_name": "FULL_NAME"}
NUMBER_ATTRIBUTES = {"x": "GEOGR1", "y": "GEOGR2", "elevation": "ELEVATION"}
ATTRIBUTES = TEXT_ATTRIBUTES | NUMBER_ATTRIBUTES

# Element codes, and the sentinel value reported by a failed sensor.
TEMPERATURE = "T"
HUMIDITY = "H"
PRESSURE = "P"
WIND_SPEED = "F"
WIND_DIRECTION = "D"
TEN_MINUTE_RAIN = "R10"
DAILY_RAIN = "SRA"
FAILED_SENSOR_VALUE = -999.0

# Line protocol escape sequences for measurement names and field names.
MEASUREMENT_ESCAPES = {",": r"\,", " ": r"\ ", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
FIELD_ESCAPES = MEASUREMENT_ESCAPES | {"=": r"\="}
