"""Load windows and incremental-load state.

Each source's daily load reads a date range derived from the run date; the
first load of a source reads its full history, later loads only the data date.
The per-source "loaded once" flag is advanced only after the load's write
succeeded, so a failed run is retried from the same state.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sinks import fs


@dataclass(frozen=True)
class WindowPolicy:
    """Fetch range of a source relative to run date ``d``: ``[d - back_from, d - back_to]``.

    ``floor`` bounds the start from below (``greatest``); a window whose start
    falls after its end fetches nothing.
    """

    source: str
    back_from: int
    back_to: int
    floor: dt.date | None = None


# Daily load policies: market prices look back one day, ad and Involve-style conversion
# loads take the previous day, the first ads run 14 days, order reports 90 days up to the
# run date, and payout reports 91 days up to the previous day but not before their floor.
DEFAULT_POLICIES: Sequence[WindowPolicy] = (
    WindowPolicy("market", 1, 0),
    WindowPolicy("ads", 1, 1),
    WindowPolicy("ads_first", 14, 1),
    WindowPolicy("conversions_a", 1, 1),
    WindowPolicy("orders_b", 90, 0),
    WindowPolicy("payouts_c", 91, 1, dt.date(2026, 4, 1)),
)


def load_windows(runs: DataFrame, policies: Sequence[WindowPolicy] = DEFAULT_POLICIES, run_col: str = "run_date") -> DataFrame:
    """``(run_date, source, from_date, to_date)`` for every run date and policy.

    The policies are a literal array exploded per run, so no join is needed.
    """
    spec = F.array(*[
        F.struct(
            F.lit(p.source).alias("source"),
            F.lit(p.back_from).alias("back_from"),
            F.lit(p.back_to).alias("back_to"),
            F.lit(p.floor).cast("date").alias("floor"),
        )
        for p in policies
    ])
    d = F.col(run_col)
    start = F.date_sub(d, F.col("_p.back_from"))
    return (
        runs.select(d.alias("run_date")).distinct()
        .withColumn("_p", F.explode(spec))
        .select(
            "run_date",
            F.col("_p.source").alias("source"),
            F.when(F.col("_p.floor").isNull(), start).otherwise(F.greatest(start, F.col("_p.floor"))).alias("from_date"),
            F.date_sub(d, F.col("_p.back_to")).alias("to_date"),
        )
    )


class LoadState:
    """One "loaded once" flag per source, kept as small JSON files in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, source: str) -> str:
        return f"{self.folder}/{source}.json"

    def loaded_once(self, source: str) -> bool:
        text = fs.read_text(self.spark, self._path(source))
        return bool(text) and bool(json.loads(text).get("loaded_once"))

    def mark_loaded(self, source: str, run_date: dt.date) -> None:
        fs.write_text(self.spark, self._path(source), json.dumps({"loaded_once": True, "run_date": run_date.isoformat()}))


def incremental_scan(records: DataFrame, run_date: dt.date, first_run: bool, date_col: str = "updated_at") -> DataFrame:
    """Rows a run reads: full history up to the data date on a first run, else the data date only.

    The data date is the day before the run; the date filter reaches the scan.
    """
    data_date = run_date - dt.timedelta(days=1)
    end = F.col(date_col) < F.lit(f"{run_date} 00:00:00").cast("timestamp_ntz")
    cond = end if first_run else end & (F.col(date_col) >= F.lit(f"{data_date} 00:00:00").cast("timestamp_ntz"))
    return records.where(cond)


def run_incremental_load(
    state: LoadState,
    source: str,
    records: DataFrame,
    run_date: dt.date,
    write: Callable[[DataFrame], None],
    date_col: str = "updated_at",
) -> DataFrame:
    """Scan by the source's state, write, and only then set the state.

    When ``write`` raises, the state stays as it was and the error propagates,
    so a rerun reads the same range again.
    """
    batch = incremental_scan(records, run_date, not state.loaded_once(source), date_col)
    write(batch)
    state.mark_loaded(source, run_date)
    return batch
