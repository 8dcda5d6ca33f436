"""The load of affiliate response pages, on made-up pages."""

import json

from tradewind.plans.affiliates import affiliate_orders, load_affiliate_pages


def record(order, status, **more):
    return {"adv_order_id": order, "status": status, "order_time": "2025-03-03T10:00:00", "updated_at": None, **more}


def conversion(status, *records):
    return json.dumps({"status": status, "data": {"nextPage": None, "data": records}})


def orders(ack, *records):
    return json.dumps({"ResponseStatus": {"Ack": ack}, "orderCount": len(records), "allianceOrderList": records})


PAGES = [
    ("net_a", 1, conversion("success", record(" 7\n", "new", payout_expect=0.0, payout_approved=-2.5), record("x7", "new"), record("8", "new"))),
    ("net_a", 2, conversion("error", record("7", "lost"))),
    ("net_a", 10, conversion("success", record("7", None), record("8", "first"), record("8", "last", sub1="é"))),
    ("net_b", 1, orders("Success", record("7", "other network", sale_amount=1.5))),
    ("net_b", 2, orders("Failure", record("9", "lost"))),
    ("net_c", 1, '{"data": [{"adv_order_id": "1'),
    ("net_c", 2, json.dumps({"data": [], "meta": {"total": 0, "skip": 0, "limit": 100}})),
    ("net_c", 3, None),
    ("net_x", 1, conversion("success", record("1", "unknown network"))),
]


def test_pages_in_any_order_and_again_give_the_same_tables(spark, scratch_dir):
    schema = "network string, page bigint, body string"
    expected = {("net_a", 7, None, None), ("net_a", 8, "last", "é"), ("net_b", 7, "other network", None)}
    for batch in (PAGES[4:], PAGES[:4], PAGES):
        summary = load_affiliate_pages(spark, spark.createDataFrame(batch, schema), scratch_dir, buckets=2)
    found = affiliate_orders(spark, scratch_dir).collect()
    assert len(found) == 3 and {(r.network, r.id, r.status, r.sub1) for r in found} == expected
    assert {(r.network, r.records, r.bad_ids, r.failed_pages) for r in summary.collect()} == {
        ("net_a", 6, 1, 1), ("net_b", 1, 0, 1), ("net_c", 0, 0, 2),
    }
    failed = spark.read.parquet(f"{scratch_dir}/failed_pages").collect()
    assert sorted((r.network, r.page) for r in failed) == [("net_a", 2), ("net_b", 2), ("net_c", 1), ("net_c", 3)]
    assert [r.adv_order_id for r in spark.read.parquet(f"{scratch_dir}/failed_records").collect()] == ["x7"]
