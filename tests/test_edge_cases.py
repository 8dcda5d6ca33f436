"""Loads, sinks and sources in the cases that are easy to get wrong."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tradewind.functions.numeric import lenient_double
from tradewind.operators.ranking import ordered_positions
from tradewind.plans import loads, streams
from tradewind.sinks import tables
from tradewind.sources import pages
from tradewind.streaming.sinks import KeyedTableSink


def test_numbers_with_a_type_suffix_are_text(spark):
    texts = ["12", " -1.5e3 ", ".5", "5.", "12d", "1f", "0x1p3", "", "NaN", "n/a", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.x for r in df.select("i", lenient_double("t").alias("x")).orderBy("i").collect()]
    assert got == [12.0, -1500.0, 0.5, 5.0] + [None] * 7


def test_rows_without_a_group_are_ranked_too(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), (None, 3), (None, 5)], "g string, v int")
    got = ordered_positions(df, ["g"], [F.col("v").asc()], position_col="p").select("g", "v", "p").collect()
    assert {tuple(r) for r in got} == {("a", 1, 1), ("a", 2, 2), (None, 3, 1), (None, 5, 2)}


def test_expired_partitions_keep_their_schema(spark, scratch_dir):
    area = f"{scratch_dir}/area"
    rows = spark.createDataFrame([(1, "2025-03-01"), (2, "2025-03-28")], "v long, day string")
    rows.write.partitionBy("day").parquet(area)
    assert tables.expire_partitions(spark, area, "day", dt.date(2025, 3, 28), 5) == ["2025-03-01"]
    assert tables.expire_partitions(spark, area, "day", dt.date(2025, 3, 28), 5) == []
    assert [r.v for r in spark.read.parquet(area).collect()] == [2]


def test_a_key_that_changes_partition_stays_one_row(spark, scratch_dir):
    sink = KeyedTableSink(f"{scratch_dir}/keyed", ["id"], "version", buckets=2)
    schema = "id long, version long, month string"
    sink.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "b")], schema))
    sink.merge(spark.createDataFrame([(1, 2, "b"), (2, 0, "c")], schema))
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(f"{scratch_dir}/keyed").select("id", "version", "month").collect())
    assert got == [(1, 2, "b"), (2, 1, "b"), (3, 1, "b")]


def test_many_partitions_are_replaced_twice(spark, scratch_dir):
    """As many partitions as a year of trading days at three widths."""
    days = spark.range(900).select(
        F.lit("AAAAA").alias("symbol"), F.timestamp_add("DAY", F.col("id").cast("int"), F.lit("2020-01-01").cast("timestamp_ntz")).alias("time"),
    )
    rows = days.select("*", F.lit("1m").alias("resolution"), F.date_format("time", "yyyyMMdd").alias("part")).coalesce(1)
    slices = rows.select("symbol", F.to_date("time").alias("_date"), "resolution", "part")
    path = f"{scratch_dir}/table"
    for _ in range(2):
        loads._replace_slices_in(spark, path, rows, slices, ["resolution", "part"], "symbol string, time timestamp_ntz, resolution string, part string")
    assert spark.read.parquet(path).count() == 900


def test_damaged_pages_and_missing_archives_fail(spark, scratch_dir, tmp_path):
    # Made-up pages; the second one is damaged on purpose.
    day = tmp_path / "2025-03-01"
    day.mkdir()
    (day / "1.json").write_text('{"data": {"nextPage": 2, "data": [1]}}')
    (day / "2.json").write_text('{"data": {"nextP')
    options = {"transport": "tradewind.sources.pages:archive_transport", "date_from": "2025-03-01", "date_to": "2025-03-01"}

    def read(archive):
        reader = pages._PagedReader({**options, "archive": str(archive)}, None)
        return [row for part in reader.partitions() for row in reader.read(part)]

    with pytest.raises(ValueError, match="page 2 of 2025-03-01"):
        read(tmp_path)
    with pytest.raises(FileNotFoundError):
        read(tmp_path / "nowhere")


def test_a_missing_page_fails_only_if_it_was_announced(spark, tmp_path):
    pages.register_paged_source(spark)
    (tmp_path / "2025-03-01").mkdir()
    body = {"status": "success", "data": {"nextPage": 2, "data": []}, "countRows": 100}
    (tmp_path / "2025-03-01" / "1.json").write_text(json.dumps(body))
    source = spark.read.format("tradewind_pages").options(
        transport="tradewind.sources.pages:archive_transport", archive=tmp_path.as_uri(), date_from="2025-03-01", date_to="2025-03-01"
    )
    assert source.option("rule", "ad").load().count() == 1
    with pytest.raises(Exception, match="page 2 of 2025-03-01 is missing"):
        source.option("rule", "conversion").load().collect()


def test_keyed_tables_keep_rows_without_a_partition(spark, scratch_dir):
    sink = KeyedTableSink(f"{scratch_dir}/t", ["id"], buckets=2)
    for rows in ([(1, None, "a"), (2, None, "b"), (3, "m", "c")], [(4, None, "d")], [(1, "m", "e")], [(2, "m", "f"), (4, "m", "g")]):
        sink.merge(spark.createDataFrame(rows, "id int, month string, value string"))
    found = spark.read.schema("id int, value string, month string").parquet(f"{scratch_dir}/t")
    assert sorted((r.id, r.month, r.value) for r in found.collect()) == [(1, "m", "e"), (2, "m", "f"), (3, "m", "c"), (4, "m", "g")]


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch_dir):
    states = spark.read.parquet(str(data_root / "sf0.001" / "bar_states.parquet"))
    states.repartition(3).write.parquet(f"{scratch_dir}/bar_states.parquet")
    merged = streams.run_stream_state_merge(spark, scratch_dir)
    assert merged.count() == states.select("symbol", "time").distinct().count()


def test_a_batch_leaves_the_partitions_of_other_keys_alone(spark, scratch_dir):
    path = f"{scratch_dir}/ids"
    sink = KeyedTableSink(path, ["id"], buckets=16)
    sink.merge(spark.range(200).withColumn("value", F.lit("old")))

    def files():
        return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}

    before = files()
    sink.merge(spark.createDataFrame([(7, "new"), (1_000, "new")], "id long, value string"))
    assert len(before - files()) <= 2
    table = spark.read.parquet(path)
    assert table.count() == 201 and {r.id for r in table.where("value = 'new'").collect()} == {7, 1_000}
    with pytest.raises(ValueError, match="isn't partitioned by"):
        KeyedTableSink(path, ["id"], buckets=8).merge(spark.range(1).withColumn("value", F.lit("x")))


def test_keys_without_a_date_share_a_partition(spark, scratch_dir):
    sink = KeyedTableSink(f"{scratch_dir}/days", ["name", "day"], "version", "day")
    schema = "name string, day date, version int"
    first, second = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    sink.merge(spark.createDataFrame([("a", None, 1), ("b", None, 1), ("a", first, 1)], schema))
    sink.merge(spark.createDataFrame([("a", None, 2), ("a", None, 0), ("a", second, 1)], schema))
    found = spark.read.schema("name string, version int, day date").parquet(f"{scratch_dir}/days").collect()
    assert {(r.name, r.day, r.version) for r in found} == {("a", None, 2), ("b", None, 1), ("a", first, 1), ("a", second, 1)}
    assert len(found) == 4
