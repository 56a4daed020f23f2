"""Declared types for all columns. Identifiers are strings to preserve leading zeros."""

from collections.abc import Mapping

TRANSACTION_SCHEMA = {
    "trans_num": "string",
    "account_id": "string",
    "trans_date_trans_time": "string",
    "cc_num": "string",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "date",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}

ACCOUNT_SCHEMA = {
    "account_id": "string",
    "cc_num": "string",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "date",
    "account_creation_date": "string",
    "email": "string",
}

DELIVERY_SCHEMA = {
    "received_at": "timestamp_ntz",
    "run_id": "bigint",
    "row_no": "bigint",
}

RESULT_SCHEMA = {
    "rule_flags": "string",
    "rule_triggered": "int",
    "anomaly": "int",
    "anomaly_score": "double",
    "predicted_fraud": "int",
    "fraud_probability": "double",
    "risk_score": "double",
    "risk_level": "string",
}

EVALUATION_SCHEMA = {
    "model": "string",
    **dict.fromkeys(["tn", "fp", "fn", "tp"], "bigint"),
    **dict.fromkeys(["accuracy", "precision", "recall", "f1_score", "auprc"], "double"),
}

COLUMN_TYPES = TRANSACTION_SCHEMA | ACCOUNT_SCHEMA | DELIVERY_SCHEMA | RESULT_SCHEMA

# When files with different schemas are combined, marks rows whose file had merchant coordinates.
HAS_COORDINATES_COLUMN = "file_has_coordinates"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
