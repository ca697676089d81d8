"""Input schemas and column roles."""

from __future__ import annotations

from collections.abc import Mapping

# The named columns of an on-time export, in published order.
EXPORT_TYPES = {
    "fl_date": "string",
    "op_carrier": "string",
    "op_carrier_fl_num": "bigint",
    "origin": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "dep_time": "double",
    "dep_delay": "double",
    "taxi_out": "double",
    "wheels_off": "double",
    "wheels_on": "double",
    "taxi_in": "double",
    "crs_arr_time": "int",
    "arr_time": "double",
    "arr_delay": "double",
    "cancelled": "double",
    "cancellation_code": "string",
    "diverted": "double",
    "crs_elapsed_time": "double",
    "actual_elapsed_time": "double",
    "air_time": "double",
    "distance": "double",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
}

# Composite key that identifies a flight.
FLIGHT_KEY = ("fl_date", "op_carrier", "op_carrier_fl_num", "origin")

# Columns available from the schedule the day before departure.
LISTED_COLUMNS = (
    *FLIGHT_KEY,
    "dest",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "distance",
)

# The listed columns used to derive features. The flight number is excluded because it is only an identifier.
SCHEDULE_COLUMNS = tuple(name for name in LISTED_COLUMNS if name != "op_carrier_fl_num")

# Columns known only after departure, excluding the target. To prevent leakage, no model may use them.
POST_DEPARTURE_COLUMNS = tuple(
    name for name in EXPORT_TYPES if name not in (*LISTED_COLUMNS, "arr_delay")
)

# The inputs of every model, in feature order.
NUMERIC_COLUMNS = (
    "distance",
    "crs_elapsed_time",
    "month",
    "day_of_week",
    "dep_hour",
    "arr_hour",
)
CATEGORICAL_COLUMNS = ("op_carrier", "origin", "dest")

# Names of delay classes 0, 1 and 2.
CLASS_NAMES = ("on_time", "minor", "major")
CLASSES = tuple(range(len(CLASS_NAMES)))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_LISTED_DDL = to_ddl({name: EXPORT_TYPES[name] for name in LISTED_COLUMNS})

EXTRACT_SCHEMA = to_ddl(EXPORT_TYPES | {"fl_date": "date"})

# Streaming sources need explicit schemas, since Spark cannot infer them from files that have not arrived yet.
STREAM_SCHEMAS = {
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "upcoming_flights": f"listing_id bigint, published_at timestamp_ntz, {_LISTED_DDL}",
    "flight_feed": (
        f"message_id bigint, sent_at timestamp_ntz, {_LISTED_DDL}, dep_delay double, arr_delay double, cancelled double"
    ),
    "predictions": "row_id bigint, model string, predicted_class int, scored_at timestamp_ntz",
}
