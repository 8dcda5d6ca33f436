"""Secrets in every version of every file, each distinct content scanned once per rule.

A ledger keeps what the rules found in each content, addressed by its SHA-256.
A scan looks only at contents that the ledger doesn't have, or has from an older
version of a rule, and then joins the findings back to every path and version
with that content.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import stored
from tradewind.llm.personal_data import match_starts
from tradewind.sinks import fs


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` takes whole runs of characters and starts only where one can
    start, so that its time grows with the length of the text.  A match counts
    if its group ``group`` has ``least`` characters or more.  Give a changed
    rule a new ``version``: contents are then scanned for it again.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        group=1,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]{1,20} ){0,3}PRIVATE KEY-----"),
    Rule("code_host", r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("chat", r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"),
    Rule("url_login", r"://[^\s/:@]{1,64}+:[^\s/:@]{3,64}+@"),
)
LEDGER_SCHEMA = "digest string, rules array<string>, spans array<struct<start:int,place:int,end:int,kind:string,rule:string>>"


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger entries for ``texts`` (digest, content, todo): what the rules named in ``todo`` find."""
    n = range(len(rules))
    found = texts.select("digest", "content", F.col("todo").alias("rules"), *(
        F.when(F.array_contains("todo", r.key), F.regexp_extract_all("content", F.lit(r.pattern), F.lit(0))).alias(f"m{i}")
        for i, r in enumerate(rules)
    ))
    # A match starts where the matches before it and the text between them end.
    cut = found.select("digest", "rules", *(f"m{i}" for i in n), *(
        F.when(F.size(f"m{i}") > 0, F.transform(F.split("content", r.pattern, -1), F.length)).alias(f"g{i}")
        for i, r in enumerate(rules)
    ))

    def spans(i: int, rule: Rule) -> Column:
        matches, gaps = F.col(f"m{i}"), F.slice(F.col(f"g{i}"), F.lit(1), F.size(f"m{i}"))
        sizes = F.zip_with(matches, gaps, lambda match, gap: F.length(match) + gap)
        parts = F.arrays_zip(matches.alias("match"), gaps.alias("gap"), match_starts(sizes).alias("at"))
        long = F.filter(parts, lambda p: F.length(F.regexp_extract(p["match"], rule.pattern, rule.group)) >= rule.least)

        def span(p: Column) -> Column:
            start = p["at"] + p["gap"]
            return F.struct(
                start.alias("start"), F.lit(i).alias("place"), (start + F.length(p["match"])).alias("end"),
                F.lit(rule.name).alias("kind"), F.lit(rule.key).alias("rule"),
            )

        return F.when(F.size(matches) > 0, F.transform(long if rule.least else parts, span))

    return cut.select("digest", "rules", F.flatten(F.array_compact(F.array(*(spans(i, r) for i, r in enumerate(rules))))).alias("spans"))


def _contents(rows: DataFrame, ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each distinct content of ``rows``: one path that has it, its number of rows, and the rules still to apply."""
    every = F.array(*(F.lit(r.key) for r in rules))
    done = ledger.groupBy("digest").agg(F.flatten(F.collect_set("rules")).alias("done"))
    found = rows.groupBy("digest").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_rows"))
    todo = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
    return found.join(done, "digest", "left").select("digest", "first_path", "n_rows", todo.alias("todo"))


def _unscanned(texts: DataFrame, contents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row of ``texts`` for each content that has rules to apply, with these rules as ``todo``.

    Two lists say the same: the contents to scan, and those that aren't simply
    new and single.  Joining the shorter one leaves the texts where they are as
    long as it is small, in the first scan of all history as in a daily one.
    """
    new = contents.where(F.size("todo") > 0)
    special = contents.where((F.col("n_rows") > 1) | (F.size("todo") < len(rules)))
    first = F.col("path").eqNullSafe(F.col("first_path"))
    if new.count() <= special.count():
        return texts.join(new, "digest").where(first).select("digest", "content", "todo")
    every = F.array(*(F.lit(r.key) for r in rules))
    marked = texts.join(special, "digest", "left")
    plain = F.col("todo").isNull()
    return marked.where(plain | (first & (F.size("todo") > 0))).select("digest", "content", F.coalesce("todo", every).alias("todo"))


def scan_versions(
    versions: DataFrame, ledger: str, path: str = "path", content: str = "content", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace column ``content`` by ``spans``: the secrets in it, by start and then in the order of ``rules``.

    ``versions`` has one row per version of a file; ``path`` tells files apart.
    ``ledger`` is the folder of the ledger, which the first scan makes and each
    scan adds to.  A scan that is cut off adds nothing and can be run again.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``.
    Spans of one kind don't overlap.  A null content counts as empty and has no
    spans.  Repeated rows all stay, and so do columns of any name but ``spans``,
    which is replaced.
    """
    spark = versions.sparkSession
    kept = [F.col(f"`{c}`") for c in versions.columns if c not in (content, "spans")]
    text = F.coalesce(F.col(f"`{content}`"), F.lit(""))
    texts = versions.select(F.col(f"`{path}`").cast("string").alias("path"), F.sha2(text, 256).alias("digest"), text.alias("content"))
    rows = stored(versions.select(F.struct(*kept).alias("row"), F.col(f"`{path}`").cast("string").alias("path"), F.sha2(text, 256).alias("digest")), "versions")

    def entries() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)

    known = entries() if fs.exists(spark, ledger) else spark.createDataFrame([], LEDGER_SCHEMA)
    contents = stored(_contents(rows, known, rules), "contents")
    scanned = _unscanned(texts, contents, rules)
    _scan(scanned, rules).write.mode("append").parquet(ledger)

    # Entries of a content may come from several scans, and hold what older versions of rules found.
    current = F.filter("spans", lambda s: s["rule"].isin([r.key for r in rules]))
    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    found = entries().select("digest", current.alias("spans")).where(F.size("spans") > 0)
    merged = F.array_distinct(F.flatten(F.collect_list("spans")))
    placed = F.sort_array(F.transform(merged, lambda s: F.struct(s["start"], order[s["kind"]].alias("place"), s["end"], s["kind"])))
    spans = F.transform(placed, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    findings = stored(found.groupBy("digest").agg(spans.alias("spans")), "findings")
    nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return rows.join(findings, "digest", "left").select("row.*", F.coalesce("spans", nothing).alias("spans"))
