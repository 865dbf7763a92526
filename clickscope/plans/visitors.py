"""Queries on visitors and their searches over a folder of tables.

Each function takes ``(spark, base_dir)``; the SQL constants state the same
results over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import cleaning, searches, visitors
from clickscope.plans.clicks import EVENTS_CTE_SQL, sessions_cte_sql
from clickscope.session import source_folder
from clickscope.sources import tables

# Spaces and tabs count alike, %XX is a byte, and a broken escape leaves a null term.
TERMS_CTE_SQL = r"""
rq AS (SELECT DISTINCT request_id, user_id, ts, split_part(url, '#', 1) AS u FROM search_requests),
rv AS (SELECT *, replace(regexp_extract(substr(u, instr(u, '?') + 1), '(?:^|&)q(?:=([^&]*))?(?:&|$)', 1), '+', ' ') AS v
       FROM rq WHERE split_part(u, '?', 1) = '/search' AND instr(u, '?') > 0),
st AS (SELECT request_id, user_id, ts,
              trim(lower(regexp_replace(try(decode(CASE WHEN NOT regexp_matches(v, '%([^0-9A-Fa-f]|$|.[^0-9A-Fa-f]|.$)')
                         THEN unhex(array_to_string(list_transform(string_split(v, '%'), lambda p, i:
                              CASE WHEN i = 1 THEN hex(p) ELSE p[1:2] || hex(p[3:]) END), '')) END)),
                   '[ \t]+', ' ', 'g'))) AS term
       FROM rv)"""


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches, distinct users and rank of every search term."""
    return searches.search_terms(tables.search_requests(spark, base_dir))


SEARCH_TERMS_SQL = "WITH" + TERMS_CTE_SQL + """
SELECT term, count(*) AS n_searches, count(DISTINCT user_id) AS n_users,
       row_number() OVER (ORDER BY count(*) DESC, term) AS rank
FROM st WHERE term <> '' GROUP BY term"""


def search_revenue(spark: SparkSession, base_dir: str, within_minutes: float = 30) -> DataFrame:
    """Purchases, buyers and revenue per search term that led to them."""
    events = cleaning.normalised_clicks(tables.click_events(spark, base_dir), ("user_id", "ts", "event", "price"), dedup=False)
    purchases = events.where(cleaning.is_purchase("event")).drop("event").distinct()
    return searches.revenue_by_search(purchases, tables.search_requests(spark, base_dir), within_minutes)


SEARCH_REVENUE_SQL = "WITH" + EVENTS_CTE_SQL + "," + TERMS_CTE_SQL + """,
p AS (SELECT event_id, user_id, ts, coalesce(price, 0.0) AS price FROM ev WHERE event = 'purchase'),
c AS (SELECT p.event_id, arg_max(st.term, (st.ts, st.request_id)) AS term
      FROM p JOIN st ON p.user_id = st.user_id AND st.ts <= p.ts AND epoch_us(p.ts) - epoch_us(st.ts) <= 1800000000
      WHERE st.term <> '' GROUP BY p.event_id)
SELECT c.term, count(*) AS n_purchases, count(DISTINCT p.user_id) AS n_buyers, sum(p.price) AS revenue
FROM p LEFT JOIN c USING (event_id) GROUP BY c.term"""


def related_searches(spark: SparkSession, base_dir: str, top: int = 5, min_users: int = 2) -> DataFrame:
    """For each search term, what most users went on to search for next."""
    return searches.related_searches(tables.search_requests(spark, base_dir), top, min_users)


RELATED_SEARCHES_SQL = "WITH" + TERMS_CTE_SQL + """,
nx AS (SELECT user_id, ts, term, lead(term) OVER w AS suggestion, lead(ts) OVER w AS next_ts
       FROM st WHERE term <> '' AND user_id IS NOT NULL AND ts IS NOT NULL
       WINDOW w AS (PARTITION BY user_id ORDER BY ts, request_id)),
pr AS (SELECT term, suggestion, count(DISTINCT user_id) AS n_users FROM nx
       WHERE term <> suggestion AND epoch_us(next_ts) - epoch_us(ts) <= 1800000000 GROUP BY 1, 2)
SELECT term, suggestion, n_users,
       CAST(row_number() OVER (PARTITION BY term ORDER BY n_users DESC, suggestion) AS INTEGER) AS rank
FROM pr WHERE n_users >= 2 QUALIFY rank <= 5"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention of the users first seen in each week."""
    return visitors.weekly_retention(tables.click_events(spark, base_dir))


USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week
           FROM click_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS n_users FROM c GROUP BY 1, 2),
s AS (SELECT *, max(n_users) FILTER (WHERE weeks_since = 0) OVER (PARTITION BY cohort_week) AS cohort_size FROM n)
SELECT cohort_week, weeks_since, cohort_size, n_users, n_users / cohort_size AS retention FROM s"""


def navigation_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves from page to page within sessions, with entries and exits."""
    return visitors.navigation_flow(cleaning.normalised_clicks(tables.click_events(spark, base_dir), ("user_id", "ts", "page"), dedup=False))


NAVIGATION_FLOW_SQL = "WITH" + EVENTS_CTE_SQL + "," + sessions_cte_sql(1_800_000_000) + """,
pg AS (SELECT sq.user_id, sq.session_seq, sq.ts, event_id, page FROM sq JOIN ev USING (event_id) WHERE page IS NOT NULL),
mv AS (SELECT page AS from_page, lead(page) OVER w AS to_page FROM pg
       WINDOW w AS (PARTITION BY user_id, session_seq ORDER BY ts, event_id)
       UNION ALL
       SELECT NULL, arg_min(page, (ts, event_id)) FROM pg GROUP BY user_id, session_seq)
SELECT from_page, to_page, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM mv GROUP BY from_page, to_page"""


def automated_visitors(spark: SparkSession, base_dir: str, limit: int = 20, out_dir: str | None = None) -> DataFrame:
    """The pace of every user, and whether it is an automated client's.

    The clicks without copies and automated users are written to ``human_clicks``."""
    out = out_dir or source_folder(spark, "automated_visitors", base_dir)
    clicks = tables.click_events(spark, base_dir)
    visitors.visitor_pace(clicks, limit).write.mode("overwrite").parquet(f"{out}/pace")
    pace = spark.read.parquet(f"{out}/pace")
    visitors.without_automated(clicks, pace).write.mode("overwrite").parquet(f"{out}/human_clicks")
    return pace


AUTOMATED_VISITORS_SQL = "WITH" + EVENTS_CTE_SQL + """,
e AS (SELECT user_id, ts, epoch_us(ts) AS us FROM ev
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND (epoch_us(ts) < 0 OR epoch_us(ts) >= 86400000000)),
n AS (SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
      FROM e)
SELECT user_id, count(*) AS n_events, max(n) AS peak_events, arg_min(ts, (-n, ts)) AS peak_start, max(n) > 20 AS automated
FROM n GROUP BY user_id"""
