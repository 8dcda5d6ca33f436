"""Session helpers: scratch folders come from the session; the package ships to workers once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradewind import session


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = session.scratch_path(spark, "job"), session.scratch_path(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_package_ships_once_and_imports_in_workers(spark):
    session.ship_library(spark)
    session.ship_library(spark)
    shipped = [f for f in spark.sparkContext.listFiles if f.endswith("tradewind.zip")]
    assert len(shipped) == 1

    def probe(batches):
        import tradewind.functions.text as text

        for pdf in batches:
            yield pdf.assign(ok=[callable(text.money_text)] * len(pdf))

    out = spark.range(3).mapInPandas(probe, "id long, ok boolean").where(F.col("ok")).count()
    assert out == 3
