"""Input schemas. IDs and geoids are strings to preserve leading zeros."""

from __future__ import annotations

from collections.abc import Mapping

LOCATION_TYPES = {
    "customer_id": "string",
    "latitude": "string",
    "longitude": "string",
    "geoid": "string",
    "customer_flag": "string",
}

PRODUCT_TYPES = {
    "business_id": "string",
    "customer_id": "string",
    "block_geoid": "string",
    "product_model": "int",
    "product_max_power": "int",
    "product_min_power": "int",
    "product_tier": "int",
}

# An offer is one business's filing for a customer and product model. Multiple rows can share this key.
OFFER_KEY = ("business_id", "customer_id", "product_model")

# Metadata columns that both change feeds prepend to the target table's columns.
CHANGE_TYPES = {
    "update_id": "bigint",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    "change_kind": "string",
}

LINE_TYPES = {
    "folder": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

STATE_TYPES = {"statefp20": "string", "state_name": "string", "state_abbr": "string"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
