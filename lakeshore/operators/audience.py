"""How users come back: rolling active users, retention by first day, and conversion inside sessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .events import dated

FUNNEL = {"viewed": "page_view", "clicked": "click", "signed_up": "signup"}


def rolling_active_users(staged: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For every date from the first to the last event: distinct users active in the last n days, for each n of ``windows``.

    An active day counts its user from that day until the window ends or
    the user's next active day takes over. So each user is one interval at a
    time, and exact counts are running sums of starts and ends per date: no
    day is copied into the windows that cover it.
    """
    days = dated(staged).select("user_id", "date_utc").distinct()
    days = days.withColumn("next", F.lead("date_utc").over(Window.partitionBy("user_id").orderBy("date_utc")))
    known = F.col("user_id").isNotNull().cast("bigint")

    def change(date: Column, window: int | None, by: Column, seen: Column) -> Column:
        """``by`` more users from ``date`` on, in one window or, for None, in all."""
        counts = [(by if window in (None, w) else F.lit(0).cast("bigint")).alias(f"active_{w}d") for w in windows]
        return F.struct(date.alias("date_utc"), seen.alias("seen"), *counts)

    ends = [change(F.least(F.date_add("date_utc", w), "next"), w, -known, F.lit(None).cast("date")) for w in windows]
    changes = days.select(F.inline(F.array(change(F.col("date_utc"), None, known, F.col("date_utc")), *ends)))
    names = [f"active_{w}d" for w in windows]
    daily = changes.groupBy("date_utc").agg(F.max("seen").alias("seen"), *(F.sum(n).alias(n) for n in names))
    # One row per date is left, however many users there are.
    by_date = Window.orderBy("date_utc")
    daily = daily.select(
        "date_utc",
        F.max("seen").over(Window.partitionBy()).alias("last"),
        F.date_sub(F.lead("date_utc").over(by_date), 1).alias("until"),
        *(F.sum(n).over(by_date).alias(n) for n in names),
    )
    daily = daily.where(F.col("date_utc") <= F.col("last"))
    dates = F.explode(F.sequence("date_utc", F.least("until", "last")))
    return daily.select(dates.alias("date_utc"), *names)


def retention_cohorts(staged: DataFrame) -> DataFrame:
    """Per first active date and days since then: users of that cohort, those active again that day, and their share."""
    days = dated(staged).where(F.col("user_id").isNotNull()).select("user_id", "date_utc").distinct()
    days = days.withColumn("cohort_date", F.min("date_utc").over(Window.partitionBy("user_id")))
    pairs = days.groupBy("cohort_date", F.date_diff("date_utc", "cohort_date").alias("days_since"))
    active = pairs.agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active on day 0, so that day holds the size of the cohort.
    size = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_users", size).select(
        "cohort_date", "days_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def session_funnel_daily(numbered: DataFrame) -> DataFrame:
    """Per UTC start date: sessions, and how many get to each step of ``FUNNEL`` after the one before.

    ``numbered`` has staged events with their ``session_number``. A step is
    reached at its earliest event after the previous step was. Each step is an
    aggregate, so that a session of very many events is never sorted in one task.
    """
    key = ["user_id", "session_number"]
    place = F.struct("event_time_utc", "event_id")
    first, *later = FUNNEL.items()
    sessions = numbered.groupBy(*key).agg(
        F.min("event_time_utc").alias("start"), F.min(F.when(F.col("event_type") == first[1], place)).alias(first[0])
    )

    def reach(sessions: DataFrame, step: tuple[str, str], before: str) -> DataFrame:
        name, event_type = step
        events = numbered.where(F.col("event_type") == event_type).select(*key, place.alias("place"))
        reached = events.join(sessions.where(F.col(before).isNotNull()).select(*key, before), key).where(F.col("place") > F.col(before))
        return sessions.join(reached.groupBy(*key).agg(F.min("place").alias(name)), key, "left")

    sessions = reduce(lambda s, i: reach(s, later[i], [*FUNNEL][i]), range(len(later)), sessions)
    return sessions.groupBy(F.to_date("start").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("sessions"), *(F.count(name).alias(name) for name in FUNNEL)
    )
