import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickscope.plans import clicks, generated, jobs
from sqlcheck import assert_frame_matches_sql, duck_rows, sf_dir


def test_modular_report_closed_forms(spark):
    base = sf_dir("sf0.001")
    row = generated.modular_clickstream_report(spark, base).first()
    assert (row["n_events"], row["users"], row["buyers"], row["visitors"]) == (2_000_000, 1_000_000, 200_000, 800_000)
    assert row["conversion"] == pytest.approx(0.25)
    assert (row["n_sessions"], row["n_hours"], row["max_hour_events"]) == (2_000_000, 556, 3_600)
    assert 400_000 * 5 <= row["revenue"] < 400_000 * 300


def test_modular_table_independent_of_partitioning(spark):
    base = sf_dir("sf0.001")
    pages, events, _ = generated.code_lists(spark, base)
    from clickscope.sources import generators
    a = generators.gen_clicks_modular(spark, pages, events, 5000, 700, partitions=1)
    b = generators.gen_clicks_modular(spark, pages, events, 5000, 700, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    big = generators.gen_clicks_modular(spark, pages, events, 10, 1_000_000_007).filter("event_id = 9").first()
    assert big["user_id"] == (9 * 2654435761) % 1_000_000_007 + 1
    prices = a.filter("event = 'purchase'").agg(F.min("price"), F.max("price")).first()
    assert 5 <= prices[0] and prices[1] < 300
    assert a.filter("event <> 'purchase' AND price <> 0").count() == 0


def test_random_clicks_shape(spark):
    base = sf_dir("sf0.01")
    df = generated.gen_clicks_random(spark, base, n_rows=200_000)
    stats = df.agg(F.count("*"), F.min("user_id"), F.max("user_id"), F.min("ts"), F.max("ts")).first()
    assert stats[0] == 200_000 and stats[1] >= 1 and stats[2] <= 1_000_000
    share = {r["event"]: r["count"] / 200_000 for r in df.groupBy("event").count().collect()}
    assert share["purchase"] == pytest.approx(0.02, abs=0.003)
    assert share["view"] == pytest.approx(0.45, abs=0.01)
    assert df.filter("event <> 'purchase' AND price <> 0").count() == 0
    rep = generated.random_clickstream_report(spark, base, n_rows=20_000).first()
    assert rep["n_events"] == 20_000


def test_customer_and_visitor_draws(spark):
    base = sf_dir("sf0.01")
    prof = generated.gen_customer_profiles(spark, base)
    [(n,)] = duck_rows("SELECT count(*) FROM shoppers", base)[1]
    assert prof.count() == n
    s = prof.agg(F.min("age"), F.max("age"), F.min("income"), F.max("income"), F.avg("purchase"),
                 F.avg("visits")).first()
    assert s[0] >= 18 and s[1] <= 64 and s[2] >= 20_000 and s[3] <= 120_000
    assert 0.3 < s[4] < 0.5 and 9 < s[5] < 11
    assert prof.filter("purchase = 0 AND spend <> 0").count() == 0
    vis = generated.gen_purchase_data(spark, base, intercept=-0.7)
    v = vis.agg(F.count("*"), F.max("income"), F.avg("clicked_ad"), F.avg("time_on_site")).first()
    assert v[1] <= 100_000 and 0.2 < v[2] < 0.4 and 4 < v[3] < 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_click_log_ingest_idempotent(spark, folder):
    base = sf_dir(folder)
    out = tempfile.mkdtemp(prefix="ingest-")
    first = jobs.click_log_ingest(spark, base, out)
    assert_frame_matches_sql(first, jobs.CLICK_LOG_INGEST_SQL, base)
    n_first = first.count()
    again = jobs.click_log_ingest(spark, base, out)
    assert again.count() == n_first
    assert again.select("event_id").distinct().count() == n_first
    assert any(d.startswith("event_date=") for d in os.listdir(f"{out}/clean"))
    q = spark.read.parquet(f"{out}/quarantine")
    assert_frame_matches_sql(q, clicks.INVALID_CLICK_EVENTS_SQL, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports(spark, folder):
    base = sf_dir(folder)
    out = tempfile.mkdtemp(prefix="export-")
    assert_frame_matches_sql(jobs.clickstream_csv_export(spark, base, out), jobs.CLICKSTREAM_CSV_EXPORT_SQL, base)
    assert_frame_matches_sql(jobs.clickstream_csv_export(spark, base, out), jobs.CLICKSTREAM_CSV_EXPORT_SQL, base)
    header = open([os.path.join(f"{out}/event_counts", f) for f in os.listdir(f"{out}/event_counts")
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "event,n_events"
    jpath = f"{out}/json"
    assert_frame_matches_sql(jobs.clickstream_json_export(spark, base, jpath), jobs.CLICKSTREAM_JSON_EXPORT_SQL, base)
    assert_frame_matches_sql(jobs.clickstream_json_export(spark, base, jpath), jobs.CLICKSTREAM_JSON_EXPORT_SQL, base)


def test_clickstream_report(spark):
    base = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="report-")
    rep = jobs.clickstream_report(spark, base, out).first()
    sql = jobs.CLICK_LOG_INGEST_SQL
    _, [(n, users)] = duck_rows(f"SELECT count(*), count(DISTINCT user_id) FROM ({sql})", base)
    assert (rep["n_events"], rep["approx_users"]) == (n, users)
    _, [(revenue, buyers, visitors)] = duck_rows(
        f"""SELECT sum(price), count(DISTINCT user_id) FILTER (event = 'purchase'),
            count(DISTINCT user_id) FILTER (event <> 'purchase') FROM ({sql})""", base)
    assert rep["revenue"] == pytest.approx(revenue) and rep["conversion"] == pytest.approx(buyers / visitors)
    _, [top] = duck_rows(f"SELECT page, count(DISTINCT user_id) AS n FROM ({sql}) GROUP BY 1 ORDER BY n DESC, page LIMIT 1", base)
    assert (rep["top_page"], rep["top_page_users"]) == top
    _, [(most,)] = duck_rows(f"SELECT count(*) AS n FROM ({sql}) GROUP BY epoch_us(ts) // 3600000000 ORDER BY n DESC LIMIT 1", base)
    assert rep["busiest_hour_events"] == most
    for name in ("event_counts", "page_unique_users", "hourly_events", "quarantine"):
        assert os.path.isdir(f"{out}/{name}")
    hours = spark.read.option("header", True).csv(f"{out}/hourly_events").collect()
    assert sum(int(r["n_events"]) for r in hours) == n
