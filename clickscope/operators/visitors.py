"""How visitors behave over time: weekly retention, the way through the site,
and the pace that gives automated clients away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from clickscope.functions.partitions import deal
from clickscope.operators.cleaning import distinct_events
from clickscope.operators.sessions import DEFAULT_GAP_MINUTES, annotate_sessions
from clickscope.operators.timeline import with_latest

# Pace is counted per user and time range of this length, so that a busy client is spread over many tasks.
PACE_RANGE_SECONDS = 600


def week_start(ts: str | Column) -> Column:
    """The Monday of the UTC week containing ``ts``."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.unix_date(day) + 3, F.lit(7)))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Copies of an event change nothing.  One shuffle by user carries the set of
    the user's weeks, which is all that a busy client sends too."""
    per_user = (events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", week_start("ts").alias("week"))
                .groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")))
    counts = (per_user.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count("*").alias("n_users")))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_size", "n_users", (F.col("n_users") / F.col("cohort_size")).alias("retention"))


def navigation_flow(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES, rows_per_bucket: int | None = None) -> DataFrame:
    """Moves between pages within sessions, with entries (from null) and exits (to null).

    ``events`` holds ``event_id``, ``user_id``, ``ts`` and a normalised
    ``page``; events without page are skipped after sessions are numbered.
    Each event ends the move from the user's event before it.  Where that was
    in another session there is an exit and an entry instead, and each user's
    last event makes one more exit."""
    sizes = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    rows = (annotate_sessions(events.select("event_id", "user_id", "ts", "page"), gap_minutes, keep_buckets=True, **sizes)
            .select("user_id", "event_id", "page", "session_seq", "_us", "_bucket").where("page IS NOT NULL"))
    rows = with_latest(rows, ["event_id"], before=F.struct("page", "session_seq"))
    none = F.lit(None).cast("string")
    page, before = F.col("page"), F.col("before.page")
    moves = F.when(F.col("before.session_seq") == F.col("session_seq"), F.array(F.struct(before.alias("f"), page.alias("t"))))
    moves = moves.when(before.isNotNull(), F.array(F.struct(before.alias("f"), none.alias("t")), F.struct(none.alias("f"), page.alias("t"))))
    moves = moves.otherwise(F.array(F.struct(none.alias("f"), page.alias("t"))))
    counted = rows.select(F.explode(moves).alias("m")).groupBy(F.col("m.f").alias("from_page"), F.col("m.t").alias("to_page")) \
                  .agg(F.count("*").alias("n"))
    last = (rows.groupBy("user_id").agg(F.max_by("page", F.struct("_us", "event_id")).alias("from_page"))
            .groupBy("from_page").agg(F.count("*").alias("n")).select("from_page", none.alias("to_page"), "n"))
    total = counted.unionByName(last).groupBy("from_page", "to_page").agg(F.sum("n").alias("n_moves"))
    return total.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_page")))


def visitor_pace(events: DataFrame, limit: int = 20, seconds: int = 60) -> DataFrame:
    """The most events that each user sends within ``seconds``, and since when.

    For every event, the user's events from its time up to but not including
    ``seconds`` later count; users above ``limit`` are ``automated``.  Events
    of 1970-01-01 come from reset clocks and are left out.  Rows are counted
    per user and range of ten minutes; those in the first ``seconds`` of a range also
    go to the range before, whose last events they may follow."""
    us, width, reach = F.unix_micros("ts"), PACE_RANGE_SECONDS * MICROS_PER_SECOND, seconds * MICROS_PER_SECOND
    if seconds > PACE_RANGE_SECONDS:
        raise ValueError(f"seconds must be at most {PACE_RANGE_SECONDS}")
    own = F.floor(F.col("_us") / width)
    ranges = F.when(F.pmod("_us", F.lit(width)) < reach, F.array(own, own - 1)).otherwise(F.array(own))
    known = (events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "user_id", us.alias("_us"))
             .where((F.col("_us") < 0) | (F.col("_us") >= MICROS_PER_DAY)))
    rows = deal(known.withColumn("_range", F.explode(ranges)), "user_id", "_range", n_rows=known.count()).distinct()
    following = Window.partitionBy("user_id", "_range").orderBy("_us").rangeBetween(0, reach - 1)
    peak = F.max(F.struct(F.col("_n").alias("n"), (-F.col("_us")).alias("back")))
    return (rows.withColumn("_n", F.count("*").over(following)).where(F.col("_range") == own)
            .groupBy("user_id").agg(F.count("*").alias("n_events"), peak.alias("p"))
            .select("user_id", "n_events", F.col("p.n").alias("peak_events"),
                    F.timestamp_micros(-F.col("p.back")).alias("peak_start"), (F.col("p.n") > limit).alias("automated")))


def without_automated(clicks: DataFrame, pace: DataFrame) -> DataFrame:
    """Clicks without copies and without those of automated users; anonymous ones stay."""
    kept = clicks.join(pace.where("automated").select("user_id"), "user_id", "left_anti").select(*clicks.columns)
    return distinct_events(kept)
