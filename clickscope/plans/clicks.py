"""Click-log queries over a folder of tables.

Each function takes ``(spark, base_dir)``, reads ``click_events`` (and the
code lists where needed) from that folder and returns a DataFrame.  The SQL
constants beside them state the same results in plain SQL over the tables
registered as views; the tests run them in DuckDB against these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.columns import conditional_amount, hour_start
from clickscope.operators import cleaning, clickstream, sessions
from clickscope.session import job_folder, source_folder
from clickscope.sources import tables

# ---------------------------------------------------------------------------
# Shared SQL fragments (also used by the job and stream queries): ``ev`` has
# one row per event with page and event normalised, ``cr`` every stored row.

EVENTS_CTE_SQL = r"""
ev AS (
  SELECT event_id, any_value(user_id) AS user_id, any_value(ts) AS ts,
         any_value(lower(regexp_replace(page, '^[ \t]+|[ \t]+$', '', 'g'))) AS page,
         any_value(lower(regexp_replace(event, '^[ \t]+|[ \t]+$', '', 'g'))) AS event,
         any_value(price) AS price
  FROM click_events GROUP BY event_id
)"""

ROWS_CTE_SQL = r"""
cr AS (
  SELECT event_id, user_id, ts,
         lower(regexp_replace(page, '^[ \t]+|[ \t]+$', '', 'g')) AS page,
         lower(regexp_replace(event, '^[ \t]+|[ \t]+$', '', 'g')) AS event,
         price
  FROM click_events
)"""


def sessions_cte_sql(gap_us: int) -> str:
    return f"""
g AS (
  SELECT event_id, user_id, ts, epoch_us(ts) AS us,
         lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev
  FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
sq AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR us - prev > {gap_us} THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_seq
  FROM g
),
ss AS (
  SELECT user_id, session_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds
  FROM sq GROUP BY user_id, session_seq
)"""


HOUR_SQL = "to_timestamp((epoch_us(ts) // 3600000000) * 3600)"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.click_events(spark, base_dir)


def _events(spark: SparkSession, base_dir: str, columns=("user_id", "ts", "page", "event", "price")) -> DataFrame:
    """Distinct events with normalised page and event."""
    return cleaning.normalised_clicks(_raw(spark, base_dir), columns)


def _rows(spark: SparkSession, base_dir: str, columns=("user_id", "page", "event")) -> DataFrame:
    """Normalised rows, copies kept (enough for distinct-user counts)."""
    return cleaning.normalised_clicks(_raw(spark, base_dir), columns, dedup=False)


# ---------------------------------------------------------------------------
# Distinct users, buyers, visitors, conversion

def unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-null visitors."""
    return clickstream.unique_users(_raw(spark, base_dir).select("user_id"), exact=True)


UNIQUE_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM click_events"


def unique_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct visitors (HyperLogLog++, 5% rsd)."""
    return clickstream.unique_users(_raw(spark, base_dir).select("user_id"), exact=False)


def unique_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with at least one purchase."""
    return clickstream.unique_buyers(_rows(spark, base_dir, ("user_id", "event")), exact=True)


UNIQUE_BUYERS_SQL = "WITH" + ROWS_CTE_SQL + """
SELECT count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers FROM cr"""


def unique_buyers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct users with a purchase."""
    return clickstream.unique_buyers(_rows(spark, base_dir, ("user_id", "event")), exact=False)


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with a non-null, non-purchase event."""
    return clickstream.unique_visitors(_rows(spark, base_dir, ("user_id", "event")), exact=True)


UNIQUE_VISITORS_SQL = "WITH" + ROWS_CTE_SQL + """
SELECT count(DISTINCT user_id) FILTER (WHERE event IS NOT NULL AND event <> 'purchase') AS visitors FROM cr"""


def unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct users with a non-null, non-purchase event."""
    return clickstream.unique_visitors(_rows(spark, base_dir, ("user_id", "event")), exact=False)


def conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers over visitors with exact distinct counts; not clamped."""
    return clickstream.buyers_and_visitors(_rows(spark, base_dir, ("user_id", "event")), exact=True)


CONVERSION_RATE_SQL = "WITH" + ROWS_CTE_SQL + """,
c AS (
  SELECT count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers,
         count(DISTINCT user_id) FILTER (WHERE event IS NOT NULL AND event <> 'purchase') AS visitors
  FROM cr
)
SELECT buyers, visitors, CASE WHEN visitors = 0 THEN NULL ELSE buyers::DOUBLE / visitors END AS conversion FROM c"""


def conversion_rate_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers over visitors from sketch estimates."""
    return clickstream.buyers_and_visitors(_rows(spark, base_dir, ("user_id", "event")), exact=False)


# ---------------------------------------------------------------------------
# Counts, revenue, hours, pages

def event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event type, largest first, with rank."""
    return clickstream.event_counts(_events(spark, base_dir, ("event",)))


EVENT_COUNTS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT event, count(*) AS n_events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, event ASC NULLS LAST) AS INTEGER) AS rank
FROM ev GROUP BY event"""


def page_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per page, largest first, with rank."""
    return clickstream.page_unique_users(_rows(spark, base_dir, ("user_id", "page")), exact=True)


PAGE_UNIQUE_USERS_SQL = "WITH" + ROWS_CTE_SQL + """
SELECT page, count(DISTINCT user_id) AS n_users,
       CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, page ASC NULLS LAST) AS INTEGER) AS rank
FROM cr GROUP BY page"""


def page_unique_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of distinct users per page, largest first, with rank."""
    return clickstream.page_unique_users(_rows(spark, base_dir, ("user_id", "page")), exact=False)


def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of purchase prices over distinct events; 0.0 when none."""
    return clickstream.total_revenue(_events(spark, base_dir, ("event", "price")))


TOTAL_REVENUE_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT coalesce(sum(CASE WHEN event = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END), 0.0) AS revenue FROM ev"""


def purchase_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue amount of every distinct event: the price on purchases, else 0.0."""
    return clickstream.purchase_amounts(_events(spark, base_dir, ("event", "price")))


PURCHASE_AMOUNTS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT event_id, CASE WHEN event = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END AS amount FROM ev"""


def purchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct purchase events with price as stored."""
    return clickstream.purchase_events(_events(spark, base_dir, ("user_id", "ts", "event", "price")))


PURCHASE_EVENTS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT event_id, user_id, ts, price FROM ev WHERE event = 'purchase'"""


def non_purchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct events that are not purchases (null events excluded)."""
    return clickstream.non_purchase_events(_events(spark, base_dir, ("user_id", "ts", "event")))


NON_PURCHASE_EVENTS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT event_id, user_id, ts, event FROM ev WHERE event IS NOT NULL AND event <> 'purchase'"""


def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per UTC hour in time order; empty hours absent."""
    return clickstream.hourly_volume(_events(spark, base_dir, ("ts",))).orderBy("hour")


HOURLY_VOLUME_SQL = "WITH" + EVENTS_CTE_SQL + f"""
SELECT {HOUR_SQL} AS hour, count(*) AS n_events FROM ev WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""


def hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, purchases, revenue and distinct buyers per UTC hour."""
    return clickstream.hourly_revenue(_events(spark, base_dir, ("user_id", "ts", "event", "price")))


HOURLY_REVENUE_SQL = "WITH" + EVENTS_CTE_SQL + f"""
SELECT {HOUR_SQL} AS hour, count(*) AS n_events,
       count(*) FILTER (WHERE event = 'purchase') AS n_purchases,
       coalesce(sum(CASE WHEN event = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END), 0.0) AS revenue,
       count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers
FROM ev WHERE ts IS NOT NULL GROUP BY 1"""


def page_counts(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Events per page, optionally after redistributing into ``partitions``."""
    return clickstream.page_counts(_events(spark, base_dir, ("page",)), partitions)


PAGE_COUNTS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT page, count(*) AS n_events FROM ev GROUP BY page"""


def page_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors, buyers, conversion and purchase revenue per page."""
    return clickstream.page_conversion(_events(spark, base_dir, ("user_id", "page", "event", "price")))


PAGE_CONVERSION_SQL = "WITH" + EVENTS_CTE_SQL + """,
p AS (
  SELECT page,
         count(DISTINCT user_id) FILTER (WHERE event IS NOT NULL AND event <> 'purchase') AS visitors,
         count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers,
         sum(CASE WHEN event = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END) AS revenue
  FROM ev WHERE page IS NOT NULL GROUP BY page
)
SELECT page, visitors, buyers, CASE WHEN visitors = 0 THEN NULL ELSE buyers::DOUBLE / visitors END AS conversion,
       revenue FROM p"""


def page_index_of_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's page code and section from the page list."""
    return clickstream.page_index(_events(spark, base_dir, ("page",)), tables.site_pages(spark, base_dir))


PAGE_INDEX_OF_EVENTS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT ev.event_id, ev.page, sp.page_idx, sp.section FROM ev LEFT JOIN site_pages sp ON ev.page = sp.page"""


def top_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page with the most distinct users (exact), ties by name."""
    return clickstream.top_page(_rows(spark, base_dir, ("user_id", "page")), exact=True)


TOP_PAGE_SQL = "WITH" + ROWS_CTE_SQL + """
SELECT page, count(DISTINCT user_id) AS n_users FROM cr WHERE page IS NOT NULL GROUP BY page
HAVING count(DISTINCT user_id) > 0 ORDER BY n_users DESC, page ASC LIMIT 1"""


def top_page_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page with the most distinct users by sketch estimates."""
    return clickstream.top_page(_rows(spark, base_dir, ("user_id", "page")), exact=False)


def busiest_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The UTC hour with the most events, ties by the earliest."""
    return clickstream.busiest_hour(_events(spark, base_dir, ("ts",)))


BUSIEST_HOUR_SQL = "WITH" + EVENTS_CTE_SQL + f"""
SELECT {HOUR_SQL} AS hour, count(*) AS n_events FROM ev WHERE ts IS NOT NULL GROUP BY 1
ORDER BY n_events DESC, hour ASC LIMIT 1"""


# ---------------------------------------------------------------------------
# Cleaning views

def dedup_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event_id with every column as stored."""
    return cleaning.distinct_events(_raw(spark, base_dir))


DEDUP_CLICK_EVENTS_SQL = "SELECT DISTINCT * FROM click_events"


def _code_lists(spark: SparkSession, base_dir: str) -> tuple[list[str], list[str], list[str]]:
    pages = cleaning.code_values(tables.site_pages(spark, base_dir), "page")
    kinds = tables.event_kinds(spark, base_dir)
    events = cleaning.code_values(kinds, "event")
    purchases = cleaning.purchase_values(kinds)
    return pages, events, purchases


def invalid_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events failing validation, with the first failing reason."""
    pages, events, _ = _code_lists(spark, base_dir)
    return cleaning.invalid_events(_raw(spark, base_dir), pages, events)


INVALID_CLICK_EVENTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT event_id, ts, page, event,
         lower(regexp_replace(page, '^[ \t]+|[ \t]+$', '', 'g')) AS np,
         lower(regexp_replace(event, '^[ \t]+|[ \t]+$', '', 'g')) AS ne
  FROM click_events
)
SELECT event_id, page, event,
       CASE WHEN ts IS NULL THEN 'null_ts'
            WHEN page IS NULL THEN 'null_page'
            WHEN np NOT IN (SELECT page FROM site_pages) THEN 'unknown_page'
            WHEN event IS NULL THEN 'null_event'
            WHEN ne NOT IN (SELECT event FROM event_kinds) THEN 'unknown_event' END AS reason
FROM r
WHERE ts IS NULL OR page IS NULL OR event IS NULL
   OR np NOT IN (SELECT page FROM site_pages) OR ne NOT IN (SELECT event FROM event_kinds)"""


def late_click_arrivals(spark: SparkSession, base_dir: str, max_delay_minutes: float = 60) -> DataFrame:
    """Distinct events received more than ``max_delay_minutes`` after they happened."""
    return cleaning.late_arrivals(_raw(spark, base_dir), max_delay_minutes)


LATE_CLICK_ARRIVALS_SQL = """
SELECT DISTINCT event_id, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay_seconds
FROM click_events WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000"""


# ---------------------------------------------------------------------------
# Sessions

def _session_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows as stored; the sessioniser removes copies in its own shuffle."""
    return _raw(spark, base_dir).select("event_id", "user_id", "ts")


def event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's previous event time for the same user and the gap to it."""
    return sessions.event_gaps(_session_input(spark, base_dir))


EVENT_GAPS_SQL = "WITH" + EVENTS_CTE_SQL + """
SELECT event_id, user_id, ts, prev_ts,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds
FROM (SELECT event_id, user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_ts
      FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL)"""


def session_starts(spark: SparkSession, base_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Flag on every event that opens a session (first event or gap above the limit)."""
    return sessions.session_starts(_session_input(spark, base_dir), gap_minutes)


SESSION_STARTS_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """
SELECT event_id, user_id, ts, CAST(CASE WHEN prev IS NULL OR us - prev > 1800000000 THEN 1 ELSE 0 END AS INTEGER) AS is_start
FROM g"""


def sessionize(spark: SparkSession, base_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Session number of every event within its user."""
    return sessions.sessionize(_session_input(spark, base_dir), gap_minutes)


SESSIONIZE_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """
SELECT event_id, user_id, ts, CAST(session_seq AS BIGINT) AS session_seq FROM sq"""


def session_lengths(spark: SparkSession, base_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Events per session, sessions keyed by user and session number."""
    return sessions.session_lengths(_session_input(spark, base_dir), gap_minutes)


SESSION_LENGTHS_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """
SELECT user_id, CAST(session_seq AS BIGINT) AS session_seq, n_events FROM ss"""


def session_durations(spark: SparkSession, base_dir: str, gap_minutes: float = 30) -> DataFrame:
    """First and last time and length in seconds of every session."""
    return sessions.session_durations(_session_input(spark, base_dir), gap_minutes)


SESSION_DURATIONS_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """
SELECT user_id, CAST(session_seq AS BIGINT) AS session_seq, start_ts, end_ts, duration_seconds FROM ss"""


def session_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sessions have each number of events (30-minute gap)."""
    return sessions.session_length_distribution(_session_input(spark, base_dir), 30)


SESSION_LENGTH_DISTRIBUTION_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """
SELECT n_events, count(*) AS n_sessions FROM ss GROUP BY n_events"""


_SESSION_SUMMARY_SCHEMA = T.StructType([
    T.StructField("n_sessions", T.LongType()),
    T.StructField("avg_events_per_session", T.DoubleType()),
    T.StructField("median_session_seconds", T.DoubleType()),
])


def _session_summary(spark: SparkSession, base_dir: str, gap_minutes: float) -> DataFrame:
    s = sessions.session_summary(_session_input(spark, base_dir), gap_minutes)
    return spark.createDataFrame([(s["n_sessions"], s["avg_events_per_session"], s["median_session_seconds"])],
                                 _SESSION_SUMMARY_SCHEMA)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, mean events per session and exact median duration (30-minute gap)."""
    return _session_summary(spark, base_dir, 30)


def session_summary_daily_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session summary with a 24-hour gap."""
    return _session_summary(spark, base_dir, 24 * 60)


def _session_summary_sql(gap_us: int) -> str:
    return "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(gap_us) + """
SELECT count(*) AS n_sessions, sum(n_events)::DOUBLE / count(*) AS avg_events_per_session,
       median(duration_seconds)::DOUBLE AS median_session_seconds FROM ss"""


SESSION_SUMMARY_SQL = _session_summary_sql(1_800_000_000)
SESSION_SUMMARY_DAILY_GAP_SQL = _session_summary_sql(86_400_000_000)


def user_session_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sessions, events, session time totals, first/last time, bought.

    Neither part needs copies removed first: the sessioniser drops them in its
    own shuffle, and a repeated purchase does not change ``bought``."""
    prof = sessions.user_session_profile(_session_input(spark, base_dir), 30)
    bought = (_rows(spark, base_dir, ("user_id", "event"))
              .filter(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max(cleaning.is_purchase("event")).alias("bought")))
    return prof.join(bought, "user_id", "left").select(
        "user_id", "n_sessions", "n_events", "total_session_seconds", "max_session_seconds",
        "first_ts", "last_ts", F.coalesce(F.col("bought"), F.lit(False)).alias("bought"))


USER_SESSION_PROFILE_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """,
b AS (SELECT user_id, bool_or(coalesce(event = 'purchase', false)) AS bought FROM ev
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT ss.user_id, count(*) AS n_sessions, sum(n_events)::BIGINT AS n_events,
       sum(duration_seconds) AS total_session_seconds, max(duration_seconds) AS max_session_seconds,
       min(start_ts) AS first_ts, max(end_ts) AS last_ts, any_value(b.bought) AS bought
FROM ss JOIN b ON ss.user_id = b.user_id GROUP BY ss.user_id"""


def session_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 30-minute sessions with a purchase, per entry page."""
    return sessions.session_conversion(_rows(spark, base_dir, ("user_id", "ts", "page", "event")))


SESSION_CONVERSION_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """,
ps AS (SELECT user_id, session_seq, arg_min_null(page, (ts, event_id)) AS entry_page,
              max(CASE WHEN event = 'purchase' THEN 1 ELSE 0 END) AS bought
       FROM (SELECT sq.*, ev.page, ev.event FROM sq JOIN ev ON sq.event_id = ev.event_id)
       GROUP BY user_id, session_seq)
SELECT entry_page, count(*) AS n_sessions, sum(bought)::BIGINT AS purchase_sessions,
       sum(bought)::DOUBLE / count(*) AS conversion
FROM ps GROUP BY entry_page"""


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per furthest funnel step (visit, product, cart, checkout,
    purchase) and the sessions reaching at least each step."""
    return sessions.session_funnel(_rows(spark, base_dir, ("user_id", "ts", "page", "event")))


SESSION_FUNNEL_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """,
st AS (SELECT sq.user_id, sq.session_seq,
              max(CASE WHEN ev.event = 'purchase' THEN 5 WHEN ev.page = 'checkout' THEN 4
                       WHEN ev.event = 'add_to_cart' OR ev.page = 'cart' THEN 3
                       WHEN ev.page = 'product' THEN 2 ELSE 1 END) AS step
       FROM sq JOIN ev ON sq.event_id = ev.event_id GROUP BY sq.user_id, sq.session_seq),
ps AS (SELECT step, count(*) AS n_sessions FROM st GROUP BY step)
SELECT CAST(step AS INTEGER) AS step,
       (['visit', 'product', 'cart', 'checkout', 'purchase'])[step] AS step_name, n_sessions,
       sum(n_sessions) OVER (ORDER BY step DESC ROWS UNBOUNDED PRECEDING)::BIGINT AS reached
FROM ps"""


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per UTC day."""
    return clickstream.daily_active_users(_raw(spark, base_dir).select("user_id", "ts"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(to_timestamp((epoch_us(ts) // 86400000000) * 86400) AS DATE) AS day, count(DISTINCT user_id) AS users
FROM click_events WHERE ts IS NOT NULL GROUP BY 1"""


def client_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, users and buyers per client platform parsed from the user agent."""
    return clickstream.client_traffic(_events(spark, base_dir, ("user_id", "event", "user_agent")))


CLIENT_TRAFFIC_SQL = "WITH" + EVENTS_CTE_SQL.replace(
    "any_value(price) AS price", "any_value(price) AS price, any_value(user_agent) AS user_agent") + r""",
c AS (SELECT *, CASE WHEN user_agent IS NULL THEN NULL
                     WHEN contains(lower(user_agent), 'bot') THEN 'bot'
                     WHEN regexp_extract(user_agent, '\(([A-Za-z]+)', 1) = '' THEN 'other'
                     ELSE regexp_extract(user_agent, '\(([A-Za-z]+)', 1) END AS client FROM ev)
SELECT client, count(*) AS n_events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers
FROM c GROUP BY client"""


# ---------------------------------------------------------------------------
# One-row reports

SUMMARY_SCHEMA = T.StructType([
    T.StructField("n_events", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("conversion", T.DoubleType()),
    T.StructField("avg_events_per_session", T.DoubleType()),
    T.StructField("median_session_seconds", T.DoubleType()),
    T.StructField("top_page", T.StringType()),
    T.StructField("top_page_users", T.LongType()),
    T.StructField("busiest_hour", T.TimestampType()),
    T.StructField("busiest_hour_events", T.LongType()),
])


def _sketch_totals(ev: DataFrame, purchases, path: str):
    """Totals and the top page from sketches per page and day, which are stored."""
    clickstream.traffic_sketches(ev, purchases).write.mode("overwrite").parquet(path)
    sketches = ev.sparkSession.read.parquet(path)
    totals = clickstream.merge_sketches(sketches).select("n_events", "revenue", "users", "buyers", "visitors").first()
    pages = clickstream.merge_sketches(sketches.where("page IS NOT NULL"), "page").where("users > 0")
    return totals, pages.orderBy(F.desc("users"), "page").select("page", "users").first()


def summarize_events(events: DataFrame, exact: bool = True, gap_minutes: float = 30,
                     purchases=(cleaning.PURCHASE,), sketch_path: str | None = None) -> dict:
    """The clickstream report as a dict of scalars.

    ``events`` holds one row per event with normalised page and event.  It is
    persisted while the few aggregate jobs run over it, so the deduplication
    shuffle happens once.  Counts, revenue, users, buyers and visitors come
    from one aggregate: exact counts through a per-user pre-aggregate (the
    busiest visitor collapses map-side), or sketches per page and day, which
    are stored under ``sketch_path`` (default: a new folder)."""
    ev = events.select("event_id", "user_id", "ts", "page", "event", "price").persist()
    buy = cleaning.is_purchase("event", purchases)
    other = cleaning.is_other_event("event", purchases)
    amount = conditional_amount(buy, "price")
    try:
        if exact:
            per_user = ev.groupBy("user_id").agg(
                F.count("*").alias("n"), F.sum(amount).alias("r"),
                F.max(buy.cast("int")).alias("b"), F.max(other.cast("int")).alias("v"))
            known = F.col("user_id").isNotNull()
            t = per_user.agg(F.sum("n"), F.sum("r"), F.count("user_id"),
                             F.sum(F.when(known, F.col("b"))), F.sum(F.when(known, F.col("v")))).first()
            tp = clickstream.top_page(ev, exact).first()
        else:
            t, tp = _sketch_totals(ev, purchases, sketch_path or job_folder(ev.sparkSession, "traffic_sketches", fresh=True))
        bh = clickstream.busiest_hour(ev).first()
        n_events, revenue, users, buyers, visitors = (t[0] or 0), (t[1] or 0.0), (t[2] or 0), (t[3] or 0), (t[4] or 0)
        sess = sessions.session_summary(ev.select("event_id", "user_id", "ts"), gap_minutes)
    finally:
        ev.unpersist()
    return {
        "n_events": n_events, "users": users, "revenue": float(revenue),
        "buyers": buyers, "visitors": visitors, "conversion": buyers / visitors if visitors else None,
        "n_sessions": sess["n_sessions"],
        "avg_events_per_session": sess["avg_events_per_session"],
        "median_session_seconds": sess["median_session_seconds"],
        "top_page": tp[0] if tp else None, "top_page_users": tp[1] if tp else None,
        "busiest_hour": bh[0] if bh else None, "busiest_hour_events": bh[1] if bh else None,
    }


def summary_frame(spark: SparkSession, s: dict, users_name: str = "users") -> DataFrame:
    """The one-row report as a DataFrame with the report schema."""
    schema = T.StructType([T.StructField(users_name if f.name == "users" else f.name, f.dataType)
                           for f in SUMMARY_SCHEMA.fields])
    return spark.createDataFrame([tuple(s[f.name] for f in SUMMARY_SCHEMA.fields)], schema)


def clickstream_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row clickstream report with exact distinct counts."""
    return summary_frame(spark, summarize_events(_events(spark, base_dir), exact=True))


def clickstream_summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row clickstream report with sketch distinct counts."""
    path = source_folder(spark, "traffic_sketches", base_dir)
    return summary_frame(spark, summarize_events(_events(spark, base_dir), exact=False, sketch_path=path))


CLICKSTREAM_SUMMARY_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + f""",
t AS (SELECT count(*) AS n_events, count(DISTINCT user_id) AS users,
             coalesce(sum(CASE WHEN event = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END), 0.0) AS revenue,
             count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers,
             count(DISTINCT user_id) FILTER (WHERE event IS NOT NULL AND event <> 'purchase') AS visitors
      FROM ev),
s AS (SELECT sum(n_events)::DOUBLE / count(*) AS avg_e, median(duration_seconds)::DOUBLE AS med FROM ss),
tp AS (SELECT page, count(DISTINCT user_id) AS n FROM ev WHERE page IS NOT NULL GROUP BY page
       HAVING count(DISTINCT user_id) > 0 ORDER BY n DESC, page LIMIT 1),
bh AS (SELECT {HOUR_SQL} AS hour, count(*) AS n FROM ev WHERE ts IS NOT NULL GROUP BY 1
       ORDER BY n DESC, hour LIMIT 1)
SELECT t.n_events, t.users, t.revenue,
       CASE WHEN t.visitors = 0 THEN NULL ELSE t.buyers::DOUBLE / t.visitors END AS conversion,
       s.avg_e AS avg_events_per_session, s.med AS median_session_seconds,
       tp.page AS top_page, tp.n AS top_page_users, bh.hour AS busiest_hour, bh.n AS busiest_hour_events
FROM t, s LEFT JOIN tp ON true LEFT JOIN bh ON true"""
