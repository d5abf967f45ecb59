"""Sheet order of the media report, and campaigns beside their peers."""

from __future__ import annotations

import pytest

from mixweek.plans import channels, report


def test_sheets_show_their_members_in_order(spark):
    # Made up for the test: ties, missing values and members that a brand lacks.
    shares = spark.createDataFrame([("a", "base", 0.7), ("a", "media", 0.2), ("a", "events", None), ("b", "competitor", 1.0)],
                                   "brand string, group string, share double")
    channel = [("a", "Display", 5.0, 1.0, 2.0, 0.1), ("a", "Facebook", 5.0, 1.5, None, 0.1), ("a", "Magazine", None, None, 1.0, None),
               ("a", "National TV", 9.0, 0.5, 1.0, 0.3)]
    table = spark.createDataFrame(channel, "brand string, channel string, contribution double, efficiency double, "
                                           "effectiveness double, share double")
    plans = spark.createDataFrame([("a", "Original", 1.0, 2.0, 3.0), ("a", "Optimized", 1.5, 2.5, None)],
                                  "brand string, scenario string, efficiency double, contribution double, total_sales double")
    found = {}
    for df in report.sheets(shares, table, plans):
        for r in sorted(df.collect(), key=lambda r: (r.brand, r.position)):
            found.setdefault((r.brand, r.sheet), []).append((r.position, r.member, r.value))
    assert found == {
        ("a", "contribution share"): [(1, "media", 0.2), (2, "events", None), (3, "base", 0.7)],
        ("b", "contribution share"): [(1, "competitor", 1.0)],
        ("a", "media share"): [(1, "Facebook", 0.1), (2, "Magazine", None), (3, "Display", 0.1), (4, "National TV", 0.3)],
        ("a", "channel efficiency"): [(1, "National TV", 0.5), (2, "Display", 1.0), (3, "Facebook", 1.5), (4, "Magazine", None)],
        ("a", "channel effectiveness"): [(1, "Display", 2.0), (2, "Facebook", None)],
        ("a", "plan efficiency"): [(1, "Original", 1.0), (2, "Optimized", 1.5)],
        ("a", "plan contribution"): [(1, "Original", 2.0), (2, "Optimized", 2.5)],
        ("a", "plan total sales"): [(1, "Original", 3.0), (2, "Optimized", None)]}


def test_report_of_a_data_folder(spark, small_dir):
    rows = report.media_report(spark, small_dir).collect()
    assert len({(r.brand, r.sheet, r.member) for r in rows}) == len(rows)
    expected = {(r.brand, r.channel): r.share for r in channels.channel_report(spark, small_dir).collect()}
    assert {(r.brand, r.member): r.value for r in rows if r.sheet == "media share"} == pytest.approx(expected)


def test_campaigns_are_compared_within_their_channel(spark, small_dir):
    rows = channels.campaign_peer_average(spark, small_dir).collect()
    assert rows
    for r in rows:
        peers = [p.efficiency for p in rows if (p.brand, p.channel) == (r.brand, r.channel) and p.efficiency is not None]
        assert (r.peer_avg_efficiency is None) == (not peers)
        if r.efficiency is None:
            assert r.above_average is None
        else:
            assert r.peer_avg_efficiency == pytest.approx(sum(peers) / len(peers))
            assert r.above_average == (r.efficiency > r.peer_avg_efficiency)
