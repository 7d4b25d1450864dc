"""Loading, checking and seeding the desk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.functions import params
from deskroute.functions.text import clean_name
from deskroute.operators import integrity as ops
from deskroute.schemas import STATE_NAMES
from deskroute.sources import tables


def _raw_loader(spark: SparkSession, tables_dir: str):
    cache: dict[str, DataFrame] = {}

    def load(name: str) -> DataFrame:
        if name not in cache:
            cache[name] = tables.load_table(spark, tables_dir, name, blanks_as_null=False)
        return cache[name]

    return load


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every desk table read with its declared schema, and its row count."""
    return tables.table_row_counts(spark, tables_dir)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys in every keyed desk table."""
    return ops.check_primary_keys(_raw_loader(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to rows that do not exist."""
    return ops.check_foreign_keys(_raw_loader(spark, tables_dir))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text longer than its declared byte limit."""
    return ops.check_lengths(_raw_loader(spark, tables_dir))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts for all key, reference and length checks."""
    return ops.integrity_report(_raw_loader(spark, tables_dir))


def normalize_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names cleaned for matching and display."""
    clients = tables.load_table(spark, tables_dir, "desk_clients")
    return clients.select("client_id", clean_name(F.col("name")).alias("name"))


def get_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assignment settings as numbers; fails on a missing or malformed one."""
    return params.get_parameters(tables.load_table(spark, tables_dir, "desk_parameters"))


def seed_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup rows every job joins to: states, types and parameters with defaults."""
    load = _raw_loader(spark, tables_dir)
    states = spark.createDataFrame(
        [(state_id, label) for state_id, label in STATE_NAMES.items()], "id long, name string"
    ).select(F.lit("state").alias("dimension"), "id", "name", F.lit(None).cast("string").alias("value"))
    product_types = load("product_types").select(
        F.lit("product_type").alias("dimension"),
        F.col("product_type_id").alias("id"),
        "name",
        F.lit(None).cast("string").alias("value"),
    )
    support_types = load("support_types").select(
        F.lit("support_type").alias("dimension"),
        F.col("support_type_id").alias("id"),
        "name",
        F.lit(None).cast("string").alias("value"),
    )
    parameters = params.with_defaults(load("desk_parameters")).select(
        F.lit("parameter").alias("dimension"), F.col("parameter_id").alias("id"), "name", "value"
    )
    return states.unionByName(product_types).unionByName(support_types).unionByName(parameters)
