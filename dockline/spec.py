"""The station feed's fixed shape: property keys, typed columns and schemas.

Everything downstream of the raw table has a fixed schema. Property keys are
pivoted from a literal list, so a new key in the feed never becomes a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
)

# Property keys that become base columns, in column order, with the base
# column each one fills and the type it is cast to.
PIVOT_KEYS: tuple[tuple[str, str, str], ...] = (
    ("Installed", "installed", "boolean"),
    ("Locked", "locked", "boolean"),
    ("InstallDate", "install_date", "date"),
    ("RemovalDate", "removal_date", "date"),
    ("Temporary", "temporary", "boolean"),
    ("NbEmptyDocks", "nb_empty_docks", "bigint"),
    ("NbDocks", "nb_docks", "bigint"),
    ("NbStandardBikes", "nb_standard_bikes", "bigint"),
    ("NbEBikes", "nb_e_bikes", "bigint"),
)

# Property keys dropped before the pivot as noise.
EXCLUDED_KEYS: tuple[str, ...] = ("NbBikes", "TerminalName")

# Snapshot label format of feed file names, 24-hour clock.
LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
LABEL_REGEX = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})"

# Columns whose change opens a new dimension version.
TRACKED = ("locked", "nb_docks", "removal_date")

STATION_COLUMNS = ("bike_point_id", "lat", "lon", "common_name")

BASE_COLUMNS = (
    "bike_point_id", "lat", "lon", "common_name", "extract_timestamp",
    "modified", "installed", "locked", "install_date", "removal_date",
    "temporary", "nb_empty_docks", "nb_docks", "nb_standard_bikes",
    "nb_e_bikes",
)

FACT_COLUMNS = (
    "bike_point_id", "extract_timestamp", "nb_empty_docks", "nb_e_bikes",
    "nb_standard_bikes",
)

# The nine columns that make up a station configuration.
CONFIG_COLUMNS = (
    "bike_point_id", "lat", "lon", "common_name", "nb_docks", "installed",
    "locked", "install_date", "removal_date",
)

DIM_COLUMNS = CONFIG_COLUMNS + ("valid_from", "valid_to")

# Raw table columns, in order.
RAW_DDL = "json STRING, filename STRING, landed_at TIMESTAMP_NTZ"

BASE_DDL = (
    "bike_point_id STRING, lat DOUBLE, lon DOUBLE, common_name STRING, "
    "extract_timestamp TIMESTAMP_NTZ, modified TIMESTAMP_NTZ, "
    "installed BOOLEAN, locked BOOLEAN, install_date DATE, "
    "removal_date DATE, temporary BOOLEAN, nb_empty_docks BIGINT, "
    "nb_docks BIGINT, nb_standard_bikes BIGINT, nb_e_bikes BIGINT"
)

FACT_DDL = (
    "bike_point_id STRING, extract_timestamp TIMESTAMP_NTZ, "
    "nb_empty_docks BIGINT, nb_e_bikes BIGINT, nb_standard_bikes BIGINT"
)

DIM_DDL = (
    "bike_point_id STRING, lat DOUBLE, lon DOUBLE, common_name STRING, "
    "nb_docks BIGINT, installed BOOLEAN, locked BOOLEAN, install_date DATE, "
    "removal_date DATE, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)

# Parse schema of one station document. Scalars are read as text so that
# numbers, numeric strings and ids of either type all come through; they
# are typed afterwards with explicit casts.
PROPERTY_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("modified", StringType()),
])

DOCUMENT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("lat", StringType()),
    StructField("lon", StringType()),
    StructField("commonName", StringType()),
    StructField("additionalProperties", ArrayType(PROPERTY_SCHEMA)),
])
