"""Dated lists on hand-made captures."""

from __future__ import annotations

from datetime import date

from screentime.llm.url_lists import filter_urls


def test_entries_count_on_the_day_of_capture(spark):
    # Made-up list and addresses.
    entries = [
        ("Bad.example", "spam", date(2025, 1, 10), "add"), ("bad.example", "spam", date(2025, 2, 1), "remove"),
        ("bad.example", "spam", date(2025, 3, 1), "add"), ("ok.example/ads", "ads", date(2025, 1, 1), "add"),
        ("ok.example/ads", "ads", date(2025, 1, 1), "add"), ("gone.example", "spam", date(2025, 1, 5), "add"),
        ("gone.example", "spam", date(2025, 1, 5), "remove"), (None, "spam", date(2025, 1, 1), "add"),
    ]
    captures = [
        (1, "http://www.BAD.example:80/x", date(2025, 1, 9)), (2, "http://www.bad.example/x", date(2025, 1, 10)),
        (3, "https://u@bad.example?q", date(2025, 2, 1)), (4, "bad.example", date(2026, 1, 1)),
        (5, "http://ok.example/ads/1#t", date(2025, 1, 1)), (6, "http://ok.example/adsense", date(2025, 1, 2)),
        (7, "http://notbad.example", date(2025, 1, 20)), (8, None, date(2025, 1, 20)), (9, "http://bad.example", None),
        (10, "http://gone.example", date(2025, 1, 6)), (2, "http://www.bad.example/x", date(2025, 1, 10)), (11, "", date(2025, 1, 20)),
    ]
    listed = spark.createDataFrame(entries, "key string, category string, day date, action string")
    table = spark.createDataFrame([(*c, "x") for c in captures], "page_id bigint, url string, fetched_on date, key string")
    got = {r.page_id: r.categories for r in filter_urls(table, listed).collect()}
    assert got == {1: [], 2: ["spam"], 3: [], 4: ["spam"], 5: ["ads"], 6: [], 7: [], 8: [], 9: [], 10: [], 11: []}
    assert filter_urls(table.limit(0), listed).count() == 0 and filter_urls(table, listed.limit(0)).where("blocked").count() == 0
