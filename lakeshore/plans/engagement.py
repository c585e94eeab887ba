"""Event registrations.

The activity stream holds one row per user action with a JSON ``props`` payload whose ``k``
field names the event (a session, open day or webinar) the action belongs to. A *registration*
is a ``signup`` action. It is *active* unless the same user has a later ``error`` action on the
same event (a failed or withdrawn sign-up). An *event* is active when it saw any ``view`` or
``click`` activity; the first of these is its date. Attendance is *confirmed* when the user has
a later ``purchase`` action on the same event. Only a strictly later time counts as later, so
an action without a time neither withdraws nor confirms anything, nor can it be withdrawn or
confirmed itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.versions import distinct_rows
from lakeshore.sources.landed import read_landed

CONFIRMED = "Confirmed attendance"


def event_registrations(events: DataFrame, confirmed_only: bool = False) -> DataFrame:
    """Active registrations to active events, with event attributes and confirmation.

    Identical actions count once; actions that name no event or no user are ignored. A user's
    last error and purchase per event and an event's first activity come from partial
    aggregates, so a crowded event is reduced before it is shuffled.
    """
    actions = distinct_rows(events).withColumn("event", F.get_json_object("props", "$.k"))
    actions = actions.where("event is not null and user_id is not null")
    last = {
        name: F.max(F.when(F.col("event_type") == kind, F.col("ts"))).alias(name)
        for name, kind in (("last_error", "error"), ("last_purchase", "purchase"))
    }
    per_user = actions.where(F.col("event_type").isin("error", "purchase")).groupBy("user_id", "event").agg(*last.values())
    live = actions.where(F.col("event_type").isin("view", "click")).groupBy("event").agg(F.min("ts").alias("EventDate"))
    signups = actions.where(F.col("event_type") == "signup").select("event_id", "user_id", "event", "ts")
    told = signups.join(per_user, ["user_id", "event"], "left").join(live, "event")
    withdrawn = F.coalesce(F.col("last_error") > F.col("ts"), F.lit(False))
    out = told.where(~withdrawn).select(
        F.col("event_id").alias("EventRegId"),
        F.col("user_id").alias("PersonId"),
        F.col("event").alias("EventName"),
        "EventDate",
        F.col("ts").alias("EventRegDate"),
        F.when(F.col("last_purchase") > F.col("ts"), CONFIRMED).alias("Attendance"),
    )
    return out.where("Attendance is not null") if confirmed_only else out


def event_registration_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_registrations(read_landed(spark, data_dir, "events"))
