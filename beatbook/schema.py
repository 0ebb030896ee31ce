"""Schemas for incident records and related tables."""

from typing import NamedTuple


class Field(NamedTuple):
    """One field of an incident record: its column name, CSV header and Spark SQL type."""

    name: str
    header: str
    sql_type: str


# Incident record fields, in CSV export order.
INCIDENT_FIELDS = (
    Field("incident_id", "ID", "bigint"),
    Field("case_number", "Case Number", "string"),
    Field("occurred_text", "Date", "string"),
    Field("block_address", "Block", "string"),
    Field("offense_code", "Offense Code", "string"),
    Field("primary_type", "Primary Type", "string"),
    Field("offense_detail", "Description", "string"),
    Field("location_description", "Location Description", "string"),
    Field("arrest", "Arrest", "boolean"),
    Field("domestic", "Domestic", "boolean"),
    Field("beat", "Beat", "int"),
    Field("district", "District", "int"),
    Field("ward", "Ward", "int"),
    Field("community_area", "Community Area", "int"),
    Field("class_code", "Class Code", "string"),
    Field("x_coordinate", "X Coordinate", "int"),
    Field("y_coordinate", "Y Coordinate", "int"),
    Field("incident_year", "Year", "int"),
    Field("updated_text", "Updated On", "string"),
    Field("latitude", "Latitude", "double"),
    Field("longitude", "Longitude", "double"),
    Field("point_text", "Location", "string"),
)

INCIDENT_COLUMNS = tuple(field.name for field in INCIDENT_FIELDS)

DEFAULT_HEADER = ",".join(field.header for field in INCIDENT_FIELDS)

INCIDENT_SCHEMA = ", ".join(
    f"{field.name} {field.sql_type}" for field in INCIDENT_FIELDS
)

CHANGE_SCHEMA = (
    f"change_id bigint, changed_at timestamp_ntz, change_kind string, {INCIDENT_SCHEMA}"
)

EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

PREDICTION_SCHEMA = (
    "prediction_id bigint, incident_id bigint, model_name string, scored_at timestamp_ntz, "
    "score double, prediction double, label int"
)

# Input features of the arrest models, in feature vector order.
FEATURE_COLUMNS = ("district", "primary_type", "hour_of_day", "domestic_str")
