"""The stages on a small corpus made for this test."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark):
    def text(i, n=60):
        return " ".join(f"word{chr(97 + (i * 7 + j * j) % 26)}{chr(97 + (i + j) % 26)}{chr(97 + i % 26)}" for j in range(n))

    rows = [(i, text(i), "en", f"s{i % 3}", 1, "extra") for i in range(24)]
    rows += [(100, text(3), "en", "s0", 1, ""), (101, text(4) + " tail", "en", "s1", 1, ""), (102, "12 34", "en", "s2", 1, ""), (103, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, plays string")
    kept = []
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(24))
    assert kept[0] == clean | {100, 101}
    assert kept[1] == (clean | {100, 101}) - {3}
    assert kept[2] == (clean | {100}) - {3}
    assert kept[3] <= kept[2] and kept[4] == kept[3]
    assert all(r.whole and len(r.ids) == r.n_tokens for r in docs.collect())
    assert [name for name, _ in pipeline.STAGES] == ["language", "exact copies", "near copies", "source mix", "tokens"]


def test_stages_decide_by_row_where_ids_repeat_or_are_null(spark):
    def text(word):
        return " ".join(f"{word}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))

    def after(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)

    one, two, near = text("one"), text("two"), text("one") + " tail"
    assert after(pipeline.keep_known_languages, [(1, one), (1, "12"), (None, "34"), (None, two)]) == [(1, one), (None, two)]
    assert after(pipeline.drop_copies, [(1, one), (1, one), (1, two), (2, one), (2, one), (None, one)]) == [(1, two), (2, one)]
    assert after(pipeline.drop_near_copies, [(1, one), (1, one), (1, two), (2, near), (None, near)]) == [(1, one), (1, two)]
    mixed = after(pipeline.mix, [(7, one), (7, two), (7, "")] + [(i, one) for i in range(5)])
    assert len(mixed) <= 8 * 3 and mixed.count((7, "")) == 1 and max(map(mixed.count, mixed)) <= 3


def test_a_wrong_decoding_of_equal_length_is_not_whole(spark, monkeypatch):
    encode = pipeline.byte_tokens.encode_texts

    def swapped(docs, ranks):
        return encode(docs, ranks).withColumn("decoded", F.encode(F.translate(F.decode("decoded", "utf-8"), "ab", "ba"), "utf-8"))

    rows = [(1, "a b", "en", "s"), (2, "c d é", "en", "s"), (3, None, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id: r.whole for r in pipeline.tokenize(spark, docs, "").collect()} == {1: True, 2: True, 3: True}
    monkeypatch.setattr(pipeline.byte_tokens, "encode_texts", swapped)
    assert {r.doc_id: r.whole for r in pipeline.tokenize(spark, docs, "").collect()} == {1: False, 2: True, 3: True}


def test_languages_are_filled_in_and_unlabelled_tables_kept(spark):
    rows = [(i, f"the river and the hill {i}", "en") for i in range(5)] + [(i, f"der Fluss und das Tal {i}", "de") for i in range(5, 10)]
    rows += [(20, "das Tal und der Fluss", None), (21, "12", None), (22, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {i: lang for i, _, lang in rows[:10]} | {20: "de"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.doc_id, r.lang) for r in pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {(i, None) for i in (*range(10), 20)}


SCHEMA = "doc_id long, text string, lang string, source string, row_key string, id int, times int"


def test_stored_and_computed_tables_give_the_same_and_no_column_is_lost(spark, scratch_dir):
    def text(i):
        return " ".join(f"w{chr(97 + (i * 5 + j * j) % 26)}{chr(97 + (i + j) % 26)}" for j in range(50))

    rows = [(i % 30, text(i % 20) + (" end" if i == 7 else ""), "en", f"s{i % 3}", f"k{i}", i, 9) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(5).write.parquet(f"{scratch_dir}/docs")
    again = spark.read.parquet(f"{scratch_dir}/docs")
    for name, stage in pipeline.STAGES[1:4]:
        computed, read = (sorted((r.doc_id, r.text) for r in stage(spark, d, "").collect()) for d in (docs, again))
        assert computed == read, name
        assert stage(spark, again, "").columns == docs.columns


def test_row_numbers_of_a_stored_table_are_unique_and_copy_nothing(spark, scratch_dir):
    spark.range(1_000).repartition(7).write.option("maxRecordsPerFile", 50).parquet(f"{scratch_dir}/t")
    table = spark.read.parquet(f"{scratch_dir}/t")
    found = pipeline.numbered(table, "n")
    assert found.inputFiles() == table.inputFiles()
    assert found.select("n").distinct().count() == 1_000
    table.write.mode("append").parquet(f"{scratch_dir}/t")  # file numbers repeat now
    twice = pipeline.numbered(spark.read.parquet(f"{scratch_dir}/t"), "n")
    assert twice.select("n").distinct().count() == 2_000


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
