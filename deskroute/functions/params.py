"""Desk settings stored as text in ``desk_parameters``.

Parameter 1 is the cap on active requests per agent, parameter 2 the minutes a
request must wait before the backlog sweep takes it, parameter 3 the sweep
interval in minutes. Values are trimmed and must read as whole numbers; a
missing, repeated or malformed setting fails the run before anything is
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAP = 1
WAIT_MINUTES = 2
SWEEP_EVERY_MINUTES = 3

# Defaults of the assignment settings, as the desk first shipped them:
# cap 2 active requests per agent, wait 1 minute.
DEFAULTS = {CAP: "2", WAIT_MINUTES: "1"}

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


class BadParameter(ValueError):
    """A needed setting is missing, repeated or not a whole number."""


def trim_text(col: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parameter_frame(params: DataFrame, wanted: dict[str, int]) -> DataFrame:
    """One row with each wanted setting as a long; evaluating it fails on bad input.

    The check runs inside the Spark job with ``raise_error``, so a bad table
    fails whichever action first touches the row.
    """
    pid = F.col("parameter_id")
    value = trim_text(F.col("value"))
    aggs = []
    for name, number in wanted.items():
        aggs.append(F.count_if(pid == number).alias(f"_n_{name}"))
        aggs.append(F.max(F.when(pid == number, value)).alias(f"_v_{name}"))
    ids = list(wanted.values())
    raw = params.filter(pid.isin(ids)).agg(*aggs)
    cols = []
    for name, number in wanted.items():
        n, v = F.col(f"_n_{name}"), F.col(f"_v_{name}")
        parsed = F.when(v.rlike(_WHOLE_NUMBER), v.try_cast("long"))
        cols.append(
            F.when(n == 0, F.raise_error(F.lit(f"parameter {number} ({name}) is missing")))
            .when(n > 1, F.raise_error(F.lit(f"parameter {number} ({name}) is repeated")))
            .when(
                parsed.isNull(),
                F.raise_error(
                    F.concat(
                        F.lit(f"parameter {number} ({name}) is not a whole number: "),
                        F.coalesce(v, F.lit("null")),
                    )
                ),
            )
            .otherwise(parsed)
            .cast("long")
            .alias(name)
        )
    return raw.select(*cols)


def read_parameters(params: DataFrame, wanted: dict[str, int]) -> dict[str, int]:
    """Validate and fetch settings to the driver: one row of a few longs."""
    try:
        row = parameter_frame(params, wanted).first()
    except Exception as exc:  # Spark wraps raise_error in a JVM exception
        message = str(exc)
        for number in wanted.values():
            if f"parameter {number} " in message:
                start = message.index(f"parameter {number} ")
                raise BadParameter(message[start:].splitlines()[0]) from exc
        raise
    return {name: int(row[name]) for name in wanted}


def read_cap(params: DataFrame) -> int:
    return read_parameters(params, {"cap": CAP})["cap"]


def read_cap_and_wait(params: DataFrame) -> tuple[int, int]:
    values = read_parameters(params, {"cap": CAP, "wait_minutes": WAIT_MINUTES})
    return values["cap"], values["wait_minutes"]


def get_parameters(params: DataFrame) -> DataFrame:
    """The assignment settings as numbers: one row with ``cap`` and ``wait_minutes``."""
    return parameter_frame(params, {"cap": CAP, "wait_minutes": WAIT_MINUTES})


def set_parameters(params: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes: each replaces every row with its id, or is added.

    Only the changes' ids are shuffled against the table; untouched rows are
    kept as stored.
    """
    changes = changes.select("parameter_id", "name", "value")
    kept = params.join(changes.select("parameter_id"), "parameter_id", "left_anti")
    return kept.unionByName(changes)


def with_defaults(params: DataFrame) -> DataFrame:
    """Add the cap and wait settings, with null names, where they are absent."""
    spark = params.sparkSession
    defaults = spark.createDataFrame(
        [(number, None, value) for number, value in DEFAULTS.items()],
        "parameter_id long, name string, value string",
    )
    missing = defaults.join(params.select("parameter_id"), "parameter_id", "left_anti")
    return params.unionByName(missing)
