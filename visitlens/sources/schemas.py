"""Input table schemas, as ordered mappings from column name to Spark type.

No table has a unique key, any row may be duplicated, and nearly every column is nullable.
"""

_STOP_SCHEMA = {
    "visit_id": "bigint",
    "user_id": "bigint",
    "brand": "string",
    "arrival_local": "timestamp_ntz",
    "dwell_seconds": "int",
    "accuracy_m": "int",
    "distance_m": "int",
    "received_utc": "timestamp",
    "shard_month": "date",
}

_CLEAN_VISIT_SCHEMA = {
    "visit_id": "bigint",
    "user_id": "bigint",
    "brand": "string",
    "visit_date": "date",
    "visit_week": "date",
    "visit_month": "date",
    "platform": "int",
    "app_id": "bigint",
    "sdk_version": "int",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "raw_visits": _STOP_SCHEMA,
    "filtered_visits": {**_STOP_SCHEMA, "filtered_rule": "string"},
    "visits": {
        **_CLEAN_VISIT_SCHEMA,
        "arrival_local": "timestamp_ntz",
        "loaded_utc": "timestamp",
    },
    "visits_history": _CLEAN_VISIT_SCHEMA,
    "user_days_per_month": {
        "user_id": "bigint",
        "visit_month": "date",
        "days_data": "int",
    },
    "user_devices": {
        "user_id": "bigint",
        "device_id": "bigint",
        "device_model": "string",
        "platform": "int",
        "first_seen_utc": "timestamp",
    },
    "surveys": {
        "survey_id": "bigint",
        "user_id": "bigint",
        "app_id": "bigint",
        "loi": "int",
        "offered_timestamp_utc": "timestamp",
        "viewed_timestamp_utc": "timestamp",
        "completed_timestamp_utc": "timestamp",
        "terminated_timestamp_utc": "timestamp",
        "expiry_date": "date",
        "shard_month": "date",
    },
    "survey_responses": {
        "survey_id": "bigint",
        "user_id": "bigint",
        "question": "string",
        "answer_id": "string",
        "answer_text": "string",
        "survey_platform": "string",
        "answered_timestamp_utc": "timestamp",
        "shard_month": "date",
    },
    "brands": {
        "brand": "string",
        "vertical": "string",
        "market": "string",
        "flavor": "string",
        "date_added": "date",
        "foot_traffic_industry_rank": "int",
        "transaction_industry_rank": "int",
    },
    "top_brand_list": {"brand": "string"},
    "survey_apps": {
        "app_id": "bigint",
        "app_name": "string",
        "platform": "int",
        "app_publisher": "string",
    },
    "publisher_costs": {
        "app_publisher": "string",
        "complete_cost": "decimal(12,2)",
        "terminate_cost": "decimal(12,2)",
        "loi_min": "int",
        "loi_max": "int",
        "count_terminate_as_complete": "boolean",
        "survey_date_from": "date",
        "survey_date_til": "date",
    },
}

PANEL_TABLES = tuple(SCHEMAS)

# Partner panel tables, which are optional in the input folder.
SCHEMAS |= {
    "partner_visits": _CLEAN_VISIT_SCHEMA,
    "partner_filtered_visits": {
        "visit_id": "bigint",
        "user_id": "bigint",
        "brand": "string",
        "arrival_local": "timestamp_ntz",
        "filtered_rule": "string",
    },
    "partner_user_days": SCHEMAS["user_days_per_month"],
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
