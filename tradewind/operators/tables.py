"""Table loading as DataFrame transforms: column mapping, keyed writes and deletes.

Each keyed write is a pure ``(target, source) -> new target`` transform; the
sinks module persists the result.  Keys match by equality, so NULL keys never
match.  A supplied NULL overwrites the stored value, and columns the source
does not supply are kept, which is why the update is ``when(matched, source)``
and never ``coalesce(source, target)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.bars import latest_by_key


# ---------------------------------------------------------------------------
# Declarative column mapping
# ---------------------------------------------------------------------------


def _spec_column(spec: Any, columns: Sequence[str]) -> Column:
    """One mapping spec -> a Column over a frame with ``columns``.

    A string names a field (NULL when absent); a list takes the first non-null
    of its string entries; ``{"source", "default"}`` uses the default only when
    the field is absent; ``{"default"}`` alone is a constant; anything else is a
    literal.
    """
    if isinstance(spec, str):
        return F.col(spec) if spec in columns else F.lit(None)
    if isinstance(spec, (list, tuple)):
        present = [F.col(s) for s in spec if isinstance(s, str) and s in columns]
        if not present:
            return F.lit(None)
        return present[0] if len(present) == 1 else F.coalesce(*present)
    if isinstance(spec, Mapping) and ("source" in spec or "default" in spec):
        source = spec.get("source")
        if isinstance(source, str) and source in columns:
            return F.col(source)
        return F.lit(spec.get("default"))
    return F.lit(spec)


def map_columns(
    df: DataFrame,
    mapping: Mapping[str, Any],
    keys: Iterable[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Project ``df`` onto target columns by a declarative ``target -> spec`` mapping.

    ``keys`` selects and orders targets and silently drops unknown names;
    ``carry`` passes identity columns through in front.  No remaining target
    is an error.
    """
    targets = list(mapping) if keys is None else [k for k in keys if k in mapping]
    if not targets:
        raise ValueError("column mapping leaves no column to write")
    cols = [F.col(c) for c in carry] + [_spec_column(mapping[t], df.columns).alias(t) for t in targets]
    return df.select(*cols)


def _record_spec_column(spec: Any, record: Column) -> Column:
    """Like :func:`_spec_column`, over a ``MAP<STRING, ...>`` record where keys may be absent."""
    if isinstance(spec, str):
        return F.try_element_at(record, F.lit(spec))
    if isinstance(spec, (list, tuple)):
        names = [s for s in spec if isinstance(s, str)]
        if not names:
            return F.lit(None)
        vals = [F.try_element_at(record, F.lit(n)) for n in names]
        return vals[0] if len(vals) == 1 else F.coalesce(*vals)
    if isinstance(spec, Mapping) and ("source" in spec or "default" in spec):
        source = spec.get("source")
        default = F.lit(spec.get("default"))
        if not isinstance(source, str):
            return default
        return F.when(F.map_contains_key(record, F.lit(source)), F.try_element_at(record, F.lit(source))).otherwise(
            default.cast("string")
        )
    return F.lit(spec)


def map_record_columns(
    df: DataFrame, record_col: str, mapping: Mapping[str, Any], keys: Iterable[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Column mapping over raw records held as a map column (e.g. decoded JSON records).

    A map can tell an absent key from a NULL value, so ``{source, default}``
    uses the default only when the key is missing, exactly as on the source
    records.
    """
    targets = list(mapping) if keys is None else [k for k in keys if k in mapping]
    if not targets:
        raise ValueError("column mapping leaves no column to write")
    rec = F.col(record_col)
    return df.select(*[F.col(c) for c in carry], *[_record_spec_column(mapping[t], rec).alias(t) for t in targets])


# ---------------------------------------------------------------------------
# Keyed writes
# ---------------------------------------------------------------------------


def _latest_source(source: DataFrame, keys: Sequence[str], order_col: str | None) -> DataFrame:
    """The latest source row per key; rows with a NULL key part never match, so each is kept."""
    if order_col is None or order_col in keys:
        return source
    complete = None
    for k in keys:
        cond = F.col(k).isNotNull()
        complete = cond if complete is None else (complete & cond)
    latest = latest_by_key(source.where(complete), keys, [order_col])
    return latest.unionByName(source.where(~complete)).drop(order_col)


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Insert new keys; on a matching key overwrite only the columns the source supplies.

    Supplied NULLs overwrite; target columns missing from the source are kept;
    keys only in the source are inserted with those columns NULL.  With
    ``order_col`` the source keeps its latest row per key (later reads win), and
    that column is not written.  Without keys the write is a plain append.
    """
    if not keys:
        return target.unionByName(source, allowMissingColumns=True)
    src = _latest_source(source, keys, order_col)
    supplied = [c for c in src.columns if c not in keys]
    s = src.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in supplied], F.lit(True).alias("_s_in"))
    joined = target.join(s, list(keys), "full_outer")
    matched = F.col("_s_in").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in supplied:
            out.append(F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [F.col(f"_s_{c}").alias(c) for c in supplied if c not in target.columns]
    return joined.select(*out, *extra)


def insert_if_absent(target: DataFrame, source_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows for source keys the target lacks (other columns NULL); existing rows stay untouched."""
    new = source_keys.select(*keys).where(
        F.coalesce(*[F.col(k).isNotNull() for k in keys]) if len(keys) == 1 else
        F.greatest(*[F.col(k).isNotNull() for k in keys])
    ).distinct().join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def refuse_repeated_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source unchanged, but failing at run time if any key occurs twice.

    The check is folded into the first key column, which every later join
    reads, so the optimizer cannot prune it away and a write fed by it fails
    before it commits anything, without a separate counting job.  Its shuffle
    on the keys is the one the following join needs.
    """
    first = keys[0]
    key_type = source.schema[first].dataType
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    checked = F.when(n > 1, F.raise_error(F.lit("merge source repeats a key")).cast(key_type)).otherwise(F.col(first))
    return source.withColumn(first, checked)


def merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], merge_keys: Sequence[str] | None = None
) -> DataFrame:
    """Matched keys update the supplied columns, unmatched source keys insert.

    ``merge_keys`` (default: ``keys``) must be among the source's columns, and a
    source repeating a merge key is refused.
    """
    mk = list(merge_keys or keys)
    missing = [k for k in mk if k not in source.columns]
    if missing:
        raise ValueError(f"merge keys {missing} are not among the source columns")
    return upsert(target, refuse_repeated_keys(source, mk), mk)


# ---------------------------------------------------------------------------
# Deletes and reloads
# ---------------------------------------------------------------------------


def delete_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is not true; rows where it is NULL stay."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(pred, F.lit(False)))


def parse_dates(dates: Iterable[str | None]) -> list:
    """Valid ISO dates among ``dates``; NULL and unparsable entries are ignored."""
    import datetime as dt

    out = []
    for d in dates:
        if d is None:
            continue
        try:
            out.append(dt.date.fromisoformat(str(d).strip()))
        except ValueError:
            continue
    return sorted(set(out))


def delete_slices(
    df: DataFrame,
    dates: Iterable[str | None],
    symbols: DataFrame | None,
    time_col: str = "time",
    symbol_col: str = "symbol",
) -> DataFrame:
    """Remove the rows of the given dates for the given symbols.

    ``dates`` are text; NULL and unparsable ones are ignored, and no valid date
    deletes nothing.  ``symbols`` is a one-column frame of symbols (an empty
    frame deletes nothing); ``None`` means every symbol.  The slice list is
    symbols times a handful of dates, joined by equality.
    """
    valid = parse_dates(dates)
    if not valid:
        return df
    date_of_row = F.to_date(F.col(time_col))
    if symbols is None:
        return df.where(~F.coalesce(date_of_row.isin(valid), F.lit(False)))
    slices = symbols.select(F.col(symbols.columns[0]).alias("_sym")).distinct().withColumn(
        "_date", F.explode(F.array(*[F.lit(d) for d in valid]))
    )
    keyed = df.withColumn("_date", date_of_row).withColumn("_sym", F.col(symbol_col))
    return keyed.join(slices, ["_sym", "_date"], "left_anti").drop("_sym", "_date")


def replace_slices(
    target: DataFrame,
    new_rows: DataFrame,
    window_dates: Sequence,
    time_col: str = "time",
    symbol_col: str = "symbol",
) -> DataFrame:
    """Repeatable reload of a date window for the symbols that have new rows.

    Those symbols lose their target rows inside the window and gain the new
    rows of the window; other symbols and dates stay.  Applying the same reload
    twice gives the same table.
    """
    in_window = F.to_date(F.col(time_col)).isin(list(window_dates))
    fresh = new_rows.where(in_window)
    touched = fresh.select(symbol_col).distinct()
    outside = target.where(~F.coalesce(in_window, F.lit(False)))
    inside_kept = target.where(in_window).join(touched, symbol_col, "left_anti")
    return outside.unionByName(inside_kept).unionByName(fresh.select(*target.columns))
