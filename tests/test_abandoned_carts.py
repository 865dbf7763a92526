"""Abandoned carts: against SQL, at the limits, and with late rows after a restart."""

from datetime import datetime, timedelta

import pytest

from clickscope.plans import streams
from clickscope.sources.tables import CLICK_EVENTS_SCHEMA
from sqlcheck import assert_frame_matches_sql, sf_dir

START = datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, tmp_path):
    base = sf_dir(folder)
    found = streams.stream_abandoned_carts(spark, base, str(tmp_path))
    assert found.count() > 0
    assert_frame_matches_sql(found, streams.STREAM_ABANDONED_CARTS_SQL, base)


def test_limits_and_late_rows(spark, tmp_path):
    def deliver(*rows):
        """Clicks made up for the test: (event_id, user_id, hours since the start, event, price)."""
        full = [tuple({"event_id": i, "user_id": u, "ts": START + timedelta(hours=h), "event": e, "price": p}.get(c)
                      for c in CLICK_EVENTS_SCHEMA.names) for i, u, h, e, p in rows]
        spark.createDataFrame(full, CLICK_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/click_events.parquet")
        found = streams.stream_abandoned_carts(spark, str(tmp_path), str(tmp_path / "out")).collect()
        return {(r["user_id"], (r["started_at"] - START).total_seconds() / 3600, r["n_added"], r["cart_value"]) for r in found}

    # The clock stands at 24 hours: a cart of exactly that age is still open.
    assert deliver((1, 1, 0, " Add_To_Cart", 5.0), (2, 2, 3, "add_to_cart", None), (3, None, 24, "view", None)) == set()
    # Time passes; the second cart has no price above 0.
    assert deliver((4, 1, 24, "add_to_cart", 0.0), (5, None, 49, "view", None)) == {(1, 0, 2, 5.0), (2, 3, 1, None)}
    # A purchase that comes late takes a reported cart back, and a copy of an event changes nothing.
    assert deliver((6, 2, 20, "purchase", 9.0), (4, 1, 24, "add_to_cart", 0.0)) == {(1, 0, 2, 5.0)}
