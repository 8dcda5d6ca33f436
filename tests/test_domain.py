"""Hand-worked cases for adjustment, contracts, ad reports, conversions, mapping, keyed writes and digests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tradewind.operators import contracts, conversions, marketing
from tradewind.operators import tables as K

ACTION_SCHEMA = (
    "symbol string, ex_date date, cash_amount double, bonus_rate double, issue_price double, issue_rate double, "
    "ref_price double, adjust_price double, adjust_rate double, is_active boolean, inserted_at timestamp_ntz"
)
DAILY_SCHEMA = "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double, version bigint"


@pytest.mark.parametrize(
    "day, codes",
    [
        (dt.date(2026, 1, 15), ["41I1G1000", "41I1G2000", "41I1G3000", "41I1G6000"]),
        (dt.date(2026, 1, 19), ["41I1G2000", "41I1G3000", "41I1G6000", "41I1G9000"]),
        (dt.date(2025, 10, 1), ["41I1FA000", "41I1FB000", "41I1FC000", "41I1G3000"]),
        (dt.date(2025, 12, 19), ["41I1G1000", "41I1G2000", "41I1G3000", "41I1G6000"]),
        (dt.date(2019, 11, 1), ["41I1XB000", "41I1XC000", "41I1A3000", "41I1A6000"]),
    ],
)
def test_contract_codes(spark, day, codes):
    cal = contracts.contract_calendar(spark.createDataFrame([(day,)], "date date"))
    got = {r.alias: r.code for r in cal.collect()}
    assert [got[a] for a in contracts.ALIASES] == codes
    req = spark.createDataFrame([("VN30F2M", "derivative", day), ("VN30F9X", "derivative", day), ("AAA", "base_stock", day)],
                                "symbol string, market_type string, date date")
    resolved = {r.symbol: r.resolved for r in contracts.resolve_symbols(req).collect()}
    assert resolved == {"VN30F2M": codes[1], "VN30F9X": None, "AAA": "AAA"}


def test_expiry_is_third_thursday(spark):
    cal = contracts.expiry_calendar(spark.createDataFrame([(dt.date(2026, 1, 2),), (dt.date(2025, 10, 30),)], "date date"))
    assert {r.month: r.expiry for r in cal.collect()} == {
        dt.date(2026, 1, 1): dt.date(2026, 1, 15),
        dt.date(2025, 10, 1): dt.date(2025, 10, 16),
    }


AD_SCHEMA = (
    "id bigint, day string, campaign string, zone string, geo string, impressions bigint, clicks bigint, "
    "conversions bigint, money double, cpm double, cpc double, cp double, ctr double"
)


def _ads(spark, moneys, day="5/3/2024"):
    rows = [(i + 1, day, f"{100 + i} kestrel promo", "1", "VN", 10, 1, 0, float(m), None, None, None, None)
            for i, m in enumerate(moneys)]
    return spark.createDataFrame(rows, AD_SCHEMA)


def _kept(spark, moneys, size=2, coverage=0.9):
    ranked = marketing.ranked_pages(marketing.keyword_rows(_ads(spark, moneys)), size)
    return sorted((r["rank"], r["money"]) for r in marketing.spend_cutoff(ranked, coverage, size).collect())


def test_spend_cutoff_keeps_the_crossing_page_whole(spark):
    assert [m for _, m in _kept(spark, [50, 30, 12, 5, 2, 1])] == [50, 30, 12, 5]


def test_spend_cutoff_stops_on_a_page_without_spend(spark):
    assert [m for _, m in _kept(spark, [0, 0, 0, 0, 0])] == [0, 0]


def test_spend_cutoff_last_page_and_repeat_rows(spark):
    # identical spend on every row: the threshold falls inside the last page
    assert len(_kept(spark, [1.0] * 7, size=3, coverage=0.99)) == 7
    assert len(_kept(spark, [1.0] * 7, size=3, coverage=0.5)) == 6


def test_report_rows_normalize(spark):
    rows = [
        (1, "5/3/2024", " 123 promo A ", "1", "vn", 1, 1, 1, 1.0, None, None, None, None),
        (2, "05/03/2024", "123", "1", None, 1, 1, 1, 1.0, None, None, None, None),
        (3, "31/02/2024", "12a b", "1", "VN", 1, 1, 1, 1.0, None, None, None, None),
        (4, "2024-03-05", "007 x", "1", "VN", 1, 1, 1, 1.0, None, None, None, None),
    ]
    out = {r.campaign: r for r in marketing.normalize_ad_rows(spark.createDataFrame(rows, AD_SCHEMA)).collect()}
    assert out[" 123 promo A "].campaign_id == "123" and out[" 123 promo A "].date == dt.date(2024, 3, 5)
    assert out[" 123 promo A "].day is None
    assert out["123"].campaign_id == "123" and out["123"].date == dt.date(2024, 3, 5)
    assert out["12a b"].campaign_id is None and out["12a b"].date is None and out["12a b"].day == "31/02/2024"
    assert out["007 x"].campaign_id == "007" and out["007 x"].day == "2024-03-05"


def test_selected_ids_compare_as_integers(spark):
    rows = [
        (1, "1/1/2025", "007 Kestrel a", "1", "VN", 1, 1, 1, 1.0, None, None, None, None),
        (2, "1/1/2025", "7 other", "2", "VN", 1, 1, 1, 2.0, None, None, None, None),
        (2, "1/1/2025", "7 other", "2", "VN", 1, 1, 1, 2.0, None, None, None, None),
        (3, "2/1/2025", "7 other", "2", "VN", 1, 1, 1, 3.0, None, None, None, None),
    ]
    ads = spark.createDataFrame(rows, AD_SCHEMA)
    sel = marketing.select_campaigns(ads)
    assert [(r.date, r.campaign_id) for r in sel.collect()] == [(dt.date(2025, 1, 1), 7)]
    kept = sorted(r.id for r in marketing.filter_by_campaigns(ads, sel).collect())
    assert kept == [1, 2]


PAYOUT_SCHEMA = (
    "fetch_seq bigint, network string, adv_order_id string, order_time timestamp_ntz, updated_at timestamp_ntz, "
    "status string, sale_amount double, payout_pending double, payout_expect double, payout_approved double, "
    "payout_rejected double, sub1 string, page bigint, fetched_at timestamp_ntz"
)


def test_conversion_enrichment(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, "net_c", "101", t, t, "pending", 2.5, 0.0, None, 1500.0, 9.0, "a", 1, t),
        (2, "net_c", " 102 ", t, t, "pending", 3.5, 0.0, 0.0, 0.0, 0.0, "b", 1, t),
        (3, "net_c", "ORD-5", t, t, "pending", 1234567.5, -4.0, None, None, None, "c", 1, t),
    ]
    out = {r.fetch_seq: r for r in conversions.enrich_conversions(spark.createDataFrame(rows, PAYOUT_SCHEMA), "2025-04-01 06:00:00").collect()}
    assert (out[1].id, out[1].sale_amount_text, out[1].payout, out[1].payout_text) == (101, "2 VND", 1500.0, "1,500 VND")
    assert (out[2].id, out[2].sale_amount_text, out[2].payout, out[2].payout_text) == (102, "4 VND", None, None)
    assert (out[3].id, out[3].sale_amount_text, out[3].payout) == (None, "1,234,568 VND", -4.0)
    assert out[3].updated_date == "2025-04-01 06:00:00"
    rejects = conversions.conversion_rejects(spark.createDataFrame(rows, PAYOUT_SCHEMA)).collect()
    assert [r.adv_order_id for r in rejects] == ["ORD-5"]


def test_approximate_distinct_is_within_five_percent(spark, data_root):
    recs = spark.read.parquet(str(data_root / "sf0.1" / "payout_records.parquet"))
    exact = recs.groupBy("network", F.to_date("order_time").alias("order_day")).agg(
        F.count_distinct("adv_order_id").alias("exact")
    )
    approx = conversions.key_audit_approx(recs)
    for r in approx.join(exact, ["network", "order_day"]).collect():
        assert abs(r.approx_ids - r.exact) <= 0.05 * r.exact


def test_column_mapping(spark):
    df = spark.createDataFrame([(None, 2)], "a int, b int")
    mapping = {
        "b": "b", "x": "x", "ab": ["a", "b", 3], "src_a": {"source": "a", "default": 9},
        "src_x": {"source": "x", "default": 9}, "const": {"default": "k"}, "lit": 7,
    }
    row = K.map_columns(df, mapping, keys=list(mapping) + ["unknown"]).collect()[0]
    assert row.asDict() == {"b": 2, "x": None, "ab": 2, "src_a": None, "src_x": 9, "const": "k", "lit": 7}
    with pytest.raises(ValueError):
        K.map_columns(df, mapping, keys=["unknown"])


def _target(spark):
    return spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "id int, v int, note string")


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_upsert_overwrites_supplied_columns_with_nulls(spark):
    src = spark.createDataFrame([(2, None), (3, 30)], "id int, v int")
    assert _as_set(K.upsert(_target(spark), src, ["id"])) == {(1, 10, "a"), (2, None, "b"), (3, 30, None)}


def test_key_only_upsert_inserts_unseen_keys(spark):
    src = spark.createDataFrame([(2,), (3,), (None,)], "id int")
    assert _as_set(K.insert_if_absent(_target(spark), src, ["id"])) == {(1, 10, "a"), (2, 20, "b"), (3, None, None)}


def test_later_read_wins_and_merge_refuses_repeated_keys(spark):
    src = spark.createDataFrame([(2, 21, 1), (2, 22, 2)], "id int, v int, seq int")
    assert _as_set(K.upsert(_target(spark), src, ["id"], order_col="seq")) == {(1, 10, "a"), (2, 22, "b")}
    with pytest.raises(Exception, match="repeats a key"):
        K.merge(_target(spark), src.drop("seq"), ["id"]).collect()
    with pytest.raises(ValueError):
        K.merge(_target(spark), src.drop("seq"), ["id"], merge_keys=["nope"])


def test_null_keys_never_match(spark):
    tgt = spark.createDataFrame([(None, 1, "t")], "id int, v int, note string")
    src = spark.createDataFrame([(None, 5)], "id int, v int")
    assert _as_set(K.upsert(tgt, src, ["id"])) == {(None, 1, "t"), (None, 5, None)}


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, 5.0), (None, 5.0), (3, None)], "a int, b double")
    assert _as_set(K.delete_where(df, "a > 2 OR b > 10")) == {(1, 5.0), (None, 5.0)}


def test_delete_slices_ignores_bad_dates_and_empty_symbol_lists(spark):
    d = spark.createDataFrame(
        [("A", dt.datetime(2025, 3, 3, 10)), ("B", dt.datetime(2025, 3, 3)), ("A", dt.datetime(2025, 3, 5))],
        "symbol string, time timestamp_ntz",
    )
    syms = spark.createDataFrame([("A",)], "symbol string")
    out = K.delete_slices(d, ["2025-03-03", "2025-02-30", None], syms)
    assert _as_set(out) == {("B", dt.datetime(2025, 3, 3)), ("A", dt.datetime(2025, 3, 5))}
    assert K.delete_slices(d, ["2025-03-03"], spark.createDataFrame([], "symbol string")).count() == 3
    assert K.delete_slices(d, ["not a date"], syms).count() == 3


def test_replace_slices_is_repeatable(spark):
    tgt = spark.createDataFrame(
        [("A", dt.datetime(2025, 3, 3), 1.0), ("A", dt.datetime(2025, 3, 4), 1.0), ("B", dt.datetime(2025, 3, 3), 1.0)],
        "symbol string, time timestamp_ntz, close double",
    )
    new = spark.createDataFrame([("A", dt.datetime(2025, 3, 3), 2.0)], "symbol string, time timestamp_ntz, close double")
    window = [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
    once = K.replace_slices(tgt, new, window)
    twice = K.replace_slices(once, new, window)
    assert _as_set(once) == _as_set(twice) == {("A", dt.datetime(2025, 3, 3), 2.0), ("B", dt.datetime(2025, 3, 3), 1.0)}


EVENT_SCHEMA = "seq bigint, symbol string, timestamp bigint, date date, event string"


def test_record_mapping_tells_absent_from_null(spark):
    df = spark.createDataFrame([({"a": None, "b": "2"},), ({"b": "3", "x": "1"},)], "r map<string,string>")
    mapping = {"b": "b", "x": "x", "ab": ["a", "b"], "src_a": {"source": "a", "default": "9"},
               "src_x": {"source": "x", "default": "9"}, "const": {"default": "k"}, "lit": 7}
    rows = [r.asDict() for r in K.map_record_columns(df, "r", mapping).collect()]
    assert rows[0] == {"b": "2", "x": None, "ab": "2", "src_a": None, "src_x": "9", "const": "k", "lit": 7}
    assert rows[1] == {"b": "3", "x": "1", "ab": "3", "src_a": "9", "src_x": "1", "const": "k", "lit": 7}


def test_weekly_buckets_from_an_origin(spark):
    from tradewind.operators import bars

    days = [dt.datetime(2025, 3, d) for d in (5, 6, 11, 12)]  # Wed, Thu, Tue, Wed
    rows = [("AAA", d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in days]
    daily = spark.createDataFrame(rows, "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume double")
    got = sorted((r.time, r.volume) for r in bars.weekly_bars(daily, origin=dt.date(2025, 3, 5)).collect())
    assert got == [(dt.datetime(2025, 3, 5), 3.0), (dt.datetime(2025, 3, 12), 1.0)]
    monday = sorted((r.time, r.volume) for r in bars.weekly_bars(daily).collect())
    assert monday == [(dt.datetime(2025, 3, 3), 2.0), (dt.datetime(2025, 3, 10), 2.0)]
