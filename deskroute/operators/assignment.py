"""Writing decisions into the ledger: upserts, completions and manual picks.

Each function maps one ledger snapshot (reduced to one row per request) to the
next. Nothing is updated in place; applying the same input twice gives the
same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.clock import ts
from deskroute.schemas import ASSIGNED, FINISHED, PENDING

LEDGER_COLUMNS = ("request_id", "agent_id", "state_id", "assigned_at")


def apply_assignments(
    reduced: DataFrame, decisions: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """Upsert decisions ``(request_id, agent_id[, assigned_at])`` into a reduced ledger.

    * agent and a pending row: becomes state 2 with that agent, stamped;
    * agent and no row: inserted in state 2, stamped;
    * no agent and no row: inserted as pending with no agent or time;
    * anything else: unchanged.

    The stamp is the decision's ``assigned_at`` when it carries one, else ``as_of``.
    """
    stamp = F.col("d_at") if "assigned_at" in decisions.columns else ts(as_of)
    d = decisions.select(
        "request_id",
        F.col("agent_id").alias("d_agent"),
        (F.col("assigned_at") if "assigned_at" in decisions.columns else F.lit(None))
        .cast("timestamp_ntz")
        .alias("d_at"),
        F.lit(True).alias("d_hit"),
    )
    joined = reduced.select(*LEDGER_COLUMNS, F.lit(True).alias("l_hit")).join(
        d, "request_id", "full"
    )
    has_agent = F.col("d_hit") & F.col("d_agent").isNotNull()
    no_row = F.col("l_hit").isNull()
    take = has_agent & (no_row | (F.col("state_id") == PENDING))
    insert_pending = F.col("d_hit") & F.col("d_agent").isNull() & no_row
    return joined.select(
        "request_id",
        F.when(take, F.col("d_agent"))
        .when(insert_pending, F.lit(None))
        .otherwise(F.col("agent_id"))
        .cast("long")
        .alias("agent_id"),
        F.when(take, F.lit(ASSIGNED))
        .when(insert_pending, F.lit(PENDING))
        .otherwise(F.col("state_id"))
        .cast("long")
        .alias("state_id"),
        F.when(take, stamp)
        .when(insert_pending, F.lit(None))
        .otherwise(F.col("assigned_at"))
        .cast("timestamp_ntz")
        .alias("assigned_at"),
    )


def completed_ids(reduced: DataFrame, completions: DataFrame) -> DataFrame:
    """Distinct ledger request ids named by at least one completion event."""
    named = completions.filter(F.col("request_id").isNotNull()).select("request_id").distinct()
    return named.join(reduced.select("request_id"), "request_id", "left_semi")


def complete_requests(reduced: DataFrame, completions: DataFrame) -> DataFrame:
    """Every known request named by an event becomes finished; agent and time are kept.

    Unknown or null ids are ignored and repeats count once, so replaying the
    same events changes nothing.
    """
    done = completed_ids(reduced, completions).withColumn("_done", F.lit(True))
    return reduced.join(done, "request_id", "left").select(
        "request_id",
        "agent_id",
        F.when(F.col("_done"), F.lit(FINISHED)).otherwise(F.col("state_id")).cast("long").alias(
            "state_id"
        ),
        "assigned_at",
    )


def manual_outcomes(reduced: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which operator-chosen ``(request_id, agent_id)`` pairs apply: only pending requests.

    The cap is deliberately not checked.
    """
    states = reduced.select("request_id", F.col("state_id").alias("_state"))
    joined = pairs.select("request_id", "agent_id").join(states, "request_id", "left")
    applied = F.coalesce(F.col("_state") == PENDING, F.lit(False))
    return joined.select(
        "request_id",
        "agent_id",
        applied.alias("applied"),
        F.when(applied, F.lit(None).cast("string")).otherwise(F.lit("not pending")).alias("reason"),
    )


def refused_pairs(
    pairs: DataFrame, requests: DataFrame, agents: DataFrame, reduced: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split operator-chosen pairs into ``(refused with a reason, the rest)``.

    Equal pairs count once. Reasons, first match wins: 'unknown request', 'unknown
    agent', 'repeated request' (several known agents for one request; all of
    them are refused) and 'not pending'.
    """
    known = pairs.select("request_id", "agent_id").distinct()
    for table, column, flag in (
        (requests.select("request_id"), "request_id", "_registered"),
        (agents.select("agent_id"), "agent_id", "_employed"),
        (reduced.filter(F.col("state_id") == PENDING).select("request_id"), "request_id", "_pending"),
    ):
        known = known.join(table.distinct().withColumn(flag, F.lit(True)), column, "left")
    chosen = known.filter("_employed").groupBy("request_id").agg(F.count("*").alias("_agents"))
    judged = known.join(chosen, "request_id", "left").select(
        "request_id",
        "agent_id",
        F.when(F.col("_registered").isNull(), "unknown request")
        .when(F.col("_employed").isNull(), "unknown agent")
        .when(F.col("_agents") > 1, "repeated request")
        .when(F.col("_pending").isNull(), "not pending")
        .alias("reason"),
    )
    refused = judged.filter(F.col("reason").isNotNull())
    return refused, judged.filter(F.col("reason").isNull()).drop("reason")


def assign_manually(
    reduced: DataFrame, pairs: DataFrame, as_of: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Apply pairs to pending requests; returns ``(outcomes, next ledger snapshot)``."""
    outcomes = manual_outcomes(reduced, pairs)
    applied = outcomes.filter("applied").select("request_id", "agent_id")
    return outcomes, apply_assignments(reduced, applied, as_of)


def take_back(reduced: DataFrame, given: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return assignments ``given`` (request_id, agent_id) at ``as_of`` to pending.

    Only those still active as given then: what was finished or assigned anew since
    stays as it is.
    """
    g = given.select("request_id", F.col("agent_id").alias("_given"))
    back = F.coalesce(
        (F.col("state_id") == ASSIGNED) & (F.col("agent_id") == F.col("_given")) & (F.col("assigned_at") == ts(as_of)),
        F.lit(False),
    )
    return reduced.join(g, "request_id", "left").select(
        "request_id",
        F.when(~back, F.col("agent_id")).alias("agent_id"),
        F.when(back, F.lit(PENDING)).otherwise(F.col("state_id")).cast("long").alias("state_id"),
        F.when(~back, F.col("assigned_at")).alias("assigned_at"),
    )


def ledger_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Requests whose state differs between two reduced snapshots."""
    old = before.select("request_id", F.col("state_id").alias("old_state_id"))
    new = after.select("request_id", F.col("state_id").alias("new_state_id"))
    return old.join(new, "request_id", "full").filter(
        ~F.col("old_state_id").eqNullSafe(F.col("new_state_id"))
    )
