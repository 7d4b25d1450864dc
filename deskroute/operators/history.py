"""Looking back: how loaded agents were at each assignment, and which cap applied then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.running import running_sum, value_in_force

# What happens first at one instant: finishes, then assignments, then the end of
# requests that were finished as soon as they were assigned.
_FINISH, _ASSIGN, _FINISH_AT_ONCE = range(3)


def audit_caps(held: DataFrame, caps: DataFrame) -> DataFrame:
    """Check every assignment against the cap in force at that moment.

    ``held`` has one row per assignment: request_id, agent_id, assigned_at and
    finished_at (null while it is active). ``caps`` has valid_from and value; see
    :func:`deskroute.functions.running.value_in_force`. Returns request_id, agent_id,
    assigned_at, cap, load (the agent's active requests just after it, itself
    included) and over_cap. At one instant an agent's finishes come first, then
    assignments by request_id. Assignments without an agent or a time give no row.
    """
    known = held.filter(F.col("agent_id").isNotNull() & F.col("assigned_at").isNotNull())
    at_once = F.col("finished_at") <= F.col("assigned_at")
    starts = F.struct(F.col("assigned_at").alias("at"), F.lit(_ASSIGN).alias("step"), F.lit(1).alias("change"))
    ends = F.struct(
        F.greatest("finished_at", "assigned_at").alias("at"),
        F.when(at_once, _FINISH_AT_ONCE).otherwise(_FINISH).alias("step"),
        F.lit(-1).alias("change"),
    )
    events = known.select(
        "agent_id", "request_id",
        F.inline(F.when(F.col("finished_at").isNull(), F.array(starts)).otherwise(F.array(starts, ends))),
    )
    loads = running_sum(events, ["agent_id"], ["at", "step", "request_id"], "change", "load")
    assigned = loads.filter(F.col("step") == _ASSIGN).select(
        "request_id", "agent_id", F.col("at").alias("assigned_at"), "load"
    )
    return value_in_force(assigned, "assigned_at", caps, "cap").select(
        "request_id", "agent_id", "assigned_at", F.col("cap").cast("long").alias("cap"), "load",
        (F.col("load") > F.col("cap")).alias("over_cap"),
    )


def peak_loads(audited: DataFrame) -> DataFrame:
    """``(agent_id, peak_load, reached_at)``: each agent's highest load and when it was first reached."""
    peak = F.min(F.struct((-F.col("load")).alias("load"), "assigned_at")).alias("peak")
    return audited.groupBy("agent_id").agg(peak).select(
        "agent_id", (-F.col("peak.load")).alias("peak_load"), F.col("peak.assigned_at").alias("reached_at")
    )


def unowned_support_requests(
    support: DataFrame, requests: DataFrame, products: DataFrame, product_requests: DataFrame, finished: DataFrame
) -> DataFrame:
    """Support requests for products that the client hadn't acquired when asking.

    A client acquires all products of a type with their first finished request for
    that type, from its registered_at on; ``finished`` holds the request_id of all
    finished requests. Support requests without a product, or whose request, client
    or time isn't known, aren't checked. Returns request_id, client_id, product_id
    and the first reason that holds: 'unknown product' (also one without a type),
    'never acquired' or 'acquired later' (at the same time counts as later).
    """
    who = requests.select("request_id", "client_id", "registered_at").dropna()
    acquired = (
        product_requests.dropna()
        .join(finished.select("request_id"), "request_id", "left_semi")
        .join(who, "request_id")
        .groupBy("client_id", "product_type_id")
        .agg(F.min("registered_at").alias("acquired_at"))
    )
    asked = (
        support.filter(F.col("product_id").isNotNull())
        .select("request_id", "product_id")
        .join(who, "request_id")
        .join(products.select("product_id", "product_type_id"), "product_id", "left")
        .join(acquired, ["client_id", "product_type_id"], "left")
    )
    reason = (
        F.when(F.col("product_type_id").isNull(), "unknown product")
        .when(F.col("acquired_at").isNull(), "never acquired")
        .when(F.col("acquired_at") >= F.col("registered_at"), "acquired later")
    )
    found = asked.select("request_id", "client_id", "product_id", reason.alias("reason"))
    return found.filter(F.col("reason").isNotNull())
