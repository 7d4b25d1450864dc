"""Schema-checked reads of the desk tables.

Each table is stored as Parquet at ``<tables_dir>/<name>.parquet``. A read
first compares the file's own schema with the declared one and fails on a
missing column or a type that cannot be read as declared; it never infers.
Stored empty strings in free-text columns read as null, as the desk has
always treated them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute import schemas

_WIDENABLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
}


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for wanted in declared.fields:
        have = stored.get(wanted.name)
        if have is None:
            problems.append(f"missing column {wanted.name}")
            continue
        allowed = _WIDENABLE.get(type(wanted.dataType), (type(wanted.dataType),))
        if not isinstance(have, allowed):
            problems.append(
                f"{wanted.name} is {have.simpleString()}, declared "
                f"{wanted.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def blank_as_null(column: str) -> Column:
    return F.nullif(F.col(column), F.lit("")).alias(column)


def with_declared_schema(
    name: str, df: DataFrame, declared: T.StructType, blanks_as_null: bool = True
) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    check_schema(name, df.schema, declared)
    cols = []
    for f in declared.fields:
        if (
            blanks_as_null
            and f.name in schemas.BLANK_AS_NULL_COLUMNS
            and isinstance(f.dataType, T.StringType)
        ):
            cols.append(blank_as_null(f.name))
        elif df.schema[f.name].dataType == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_table(
    spark: SparkSession, tables_dir: str, name: str, blanks_as_null: bool = True
) -> DataFrame:
    """Read one desk table with its declared schema.

    With ``blanks_as_null=False`` text comes back exactly as stored.
    """
    declared = schemas.DESK_TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return with_declared_schema(name, df, declared, blanks_as_null)


def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored assignment row exactly as stored, repeats included."""
    df = spark.read.parquet(table_path(tables_dir, "ledger"))
    check_schema("ledger", df.schema, schemas.LEDGER)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LEDGER.fields]
    )


@dataclass
class Desk:
    """Lazily loaded desk tables from one folder."""

    spark: SparkSession
    tables_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.DESK_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> Desk:
        """This desk with some of its tables replaced."""
        return Desk(self.spark, self.tables_dir, {**self._cache, **tables})


def load_desk(spark: SparkSession, tables_dir: str) -> Desk:
    return Desk(spark, tables_dir)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every desk table, read with its declared schema.

    All twelve counts run as one Spark job: each table contributes a single
    partial count, and the union of twelve one-row aggregates is tiny.
    """
    parts = [
        load_table(spark, tables_dir, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.DESK_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
