"""The data model: table schemas, primary keys, valid ranges and foreign keys."""

from collections.abc import Mapping

# The five sources in load order. The first column of each table is its primary key.
SOURCE_COLUMNS = {
    "trips": {
        "trip_id": "bigint",
        "driver_id": "bigint",
        "vehicle_id": "bigint",
        "trip_date": "date",
        "time_of_day": "string",
        "distance_km": "double",
        "duration_min": "bigint",
        "route_risk_rating": "double",
        "speed_violation": "boolean",
    },
    "drivers": {
        "driver_id": "bigint",
        "driver_age": "bigint",
        "experience_years": "double",
        "fatigue_score": "double",
        "license_class": "string",
        "region": "string",
    },
    "vehicles": {
        "vehicle_id": "bigint",
        "vehicle_age": "bigint",
        "maintenance_score": "double",
        "cargo_weight_compliance": "boolean",
        "vehicle_type": "string",
        "mileage": "bigint",
    },
    "environment": {
        "trip_id": "bigint",
        "weather_condition": "string",
        "road_type": "string",
        "visibility_score": "double",
        "road_condition": "string",
    },
    "incidents": {
        "incident_id": "bigint",
        "trip_id": "bigint",
        "incident_type": "string",
        "severity": "string",
        "injury_reported": "boolean",
        "damage_cost_usd": "double",
    },
}

# A feed message consists of these two metadata columns followed by a full source record.
MESSAGE_COLUMNS = {"message_id": "bigint", "recorded_at": "timestamp_ntz"}
FEEDS = {
    "trips": "trip_feed",
    "incidents": "incident_feed",
    "drivers": "driver_updates",
}
# The gateway writes a receipt each time a message arrives.
RECEIPT_COLUMNS = {"message_id": "bigint", "arrived_at": "timestamp_ntz"}
# Delivered files are archived with one row per line.
LINE_COLUMNS = {
    "delivery_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}

TABLE_COLUMNS = {
    **SOURCE_COLUMNS,
    "trip_feed": {**MESSAGE_COLUMNS, **SOURCE_COLUMNS["trips"]},
    "incident_feed": {
        **MESSAGE_COLUMNS,
        **SOURCE_COLUMNS["incidents"],
        "withdrawn": "boolean",
    },
    "driver_updates": {**MESSAGE_COLUMNS, **SOURCE_COLUMNS["drivers"]},
    **{f"{feed}_arrivals": RECEIPT_COLUMNS for feed in FEEDS.values()},
    "csv_lines": LINE_COLUMNS,
    "spreadsheet_lines": LINE_COLUMNS,
    "ingestion_log": {
        "log_id": "bigint",
        "source": "string",
        "rows_ingested": "bigint",
        "column_count": "bigint",
        "status": "string",
        "ingested_at": "timestamp_ntz",
        "notes": "string",
    },
}

# Inclusive bounds of plausible values, by table and column.
VALID_RANGES = {
    "drivers": {
        "driver_age": (16, 80),
        "experience_years": (0, 60),
        "fatigue_score": (0, 10),
    },
    "vehicles": {
        "vehicle_age": (0, 30),
        "maintenance_score": (0, 10),
        "mileage": (0, 500_000),
    },
    "trips": {
        "distance_km": (0, 2000),
        "duration_min": (1, 1440),
        "route_risk_rating": (0, 10),
    },
    "environment": {"visibility_score": (0, 10)},
    "incidents": {"damage_cost_usd": (0, 200_000)},
}

# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    ("trips", "driver_id", "drivers"),
    ("trips", "vehicle_id", "vehicles"),
    ("environment", "trip_id", "trips"),
    ("incidents", "trip_id", "trips"),
)

# IDs are mostly sequential, so rows from the same period fall into a few ID ranges of this size.
# This speeds up merges and lookups but does not affect results.
IDS_PER_RUN = 1 << 20

# Incident severity levels, in ascending order.
SEVERITIES = ("Low", "Medium", "High")


def primary_key(source: str) -> str:
    """Return the primary key column of `source`. Uniqueness is expected but not guaranteed."""
    return next(iter(SOURCE_COLUMNS[source]))


def staged_name(source: str) -> str:
    """Return the name of the staging table for `source`."""
    return f"stg_{source}"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
