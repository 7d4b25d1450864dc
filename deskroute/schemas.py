"""Declared schemas of the service-desk tables.

Ids are 64-bit integers, text is string and times are timestamps without a
zone. Loads are checked against these schemas instead of trusting whatever a
file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
TIME = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PRODUCT_TYPES = _schema(("product_type_id", ID), ("name", TEXT))
SUPPORT_TYPES = _schema(("support_type_id", ID), ("name", TEXT))
DESK_PARAMETERS = _schema(("parameter_id", ID), ("name", TEXT), ("value", TEXT))
PRODUCTS = _schema(
    ("product_id", ID), ("product_type_id", ID), ("name", TEXT), ("description", TEXT)
)
DESK_CLIENTS = _schema(("client_id", ID), ("name", TEXT))
AGENTS = _schema(("agent_id", ID), ("name", TEXT))
REQUESTS = _schema(
    ("request_id", ID), ("client_id", ID), ("note", TEXT), ("registered_at", TIME)
)
PRODUCT_REQUESTS = _schema(("request_id", ID), ("product_type_id", ID))
SUPPORT_REQUESTS = _schema(("request_id", ID), ("support_type_id", ID), ("product_id", ID))
LEDGER = _schema(
    ("request_id", ID), ("agent_id", ID), ("state_id", ID), ("assigned_at", TIME)
)
INTAKE = _schema(
    ("request_id", ID),
    ("kind", TEXT),
    ("client_id", ID),
    ("product_type_id", ID),
    ("support_type_id", ID),
    ("product_id", ID),
    ("note", TEXT),
    ("registered_at", TIME),
    ("received_at", TIME),
)
COMPLETIONS = _schema(
    ("event_id", ID),
    ("request_id", ID),
    ("agent_id", ID),
    ("finished_at", TIME),
    ("received_at", TIME),
)

# Every desk table in load order: the fixed lookups, the registered snapshot,
# then the two landing feeds.
DESK_TABLES: dict[str, T.StructType] = {
    "product_types": PRODUCT_TYPES,
    "support_types": SUPPORT_TYPES,
    "desk_parameters": DESK_PARAMETERS,
    "products": PRODUCTS,
    "desk_clients": DESK_CLIENTS,
    "agents": AGENTS,
    "requests": REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "support_requests": SUPPORT_REQUESTS,
    "ledger": LEDGER,
    "intake": INTAKE,
    "completions": COMPLETIONS,
}

# Free-text columns in which a stored empty string means "no value".
BLANK_AS_NULL_COLUMNS = ("name", "note", "description", "value")

# Request states.
PENDING, ASSIGNED, FINISHED = 1, 2, 3
STATE_NAMES = {PENDING: "pending", ASSIGNED: "assigned", FINISHED: "finished"}

# Declared primary keys: (table, key column).
PRIMARY_KEYS = (
    ("product_types", "product_type_id"),
    ("support_types", "support_type_id"),
    ("desk_parameters", "parameter_id"),
    ("products", "product_id"),
    ("desk_clients", "client_id"),
    ("agents", "agent_id"),
    ("requests", "request_id"),
    ("product_requests", "request_id"),
    ("support_requests", "request_id"),
    ("ledger", "request_id"),
)

# Declared references: (child table, child column, parent table, parent key).
# The parent "states" is the fixed set of request states.
FOREIGN_KEYS = (
    ("products", "product_type_id", "product_types", "product_type_id"),
    ("requests", "client_id", "desk_clients", "client_id"),
    ("product_requests", "request_id", "requests", "request_id"),
    ("product_requests", "product_type_id", "product_types", "product_type_id"),
    ("support_requests", "request_id", "requests", "request_id"),
    ("support_requests", "support_type_id", "support_types", "support_type_id"),
    ("support_requests", "product_id", "products", "product_id"),
    ("ledger", "request_id", "requests", "request_id"),
    ("ledger", "agent_id", "agents", "agent_id"),
    ("ledger", "state_id", "states", "state_id"),
)

# Declared text limits in UTF-8 bytes: (table, column, limit).
LENGTH_LIMITS = (
    ("product_types", "name", 100),
    ("support_types", "name", 100),
    ("desk_parameters", "name", 100),
    ("desk_parameters", "value", 100),
    ("desk_clients", "name", 100),
    ("agents", "name", 100),
    ("products", "name", 100),
    ("products", "description", 200),
    ("requests", "note", 200),
)
