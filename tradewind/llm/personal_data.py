"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is a column expression.  The places of a pattern's matches follow
from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` never backtracks over what it has matched, and starts only
    where a run of its first characters starts, so that its time grows with the
    length of the text.  ``context`` are words that make a match likelier when
    one stands close before it.  Matches that score less than ``least`` go.
    """

    name: str
    pattern: str
    context: str
    score: float
    least: float = 0.0


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "e-?mail|contact|write|address|mailto",
        0.9,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip|host|server|address|login",
        0.6,
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|mastercard|amex|credit|payment|cvv", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|tel|call|mobile|fax|whatsapp", 0.7),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        "iban|account|bank|transfer|konto|compte|cuenta",
        0.8,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "ssn|social security|taxpayer",
        0.3,
        0.5,
    ),
)
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
_BLOCK = 256


def match_starts(sizes: Column) -> Column:
    """For each element, the sum of those before it.

    Sums run inside blocks of elements, on top of the sums of earlier blocks,
    so that the work stays near-linear for texts with very many matches.
    """
    zero = F.lit(0)

    def total(x: Column) -> Column:
        return F.aggregate(x, zero, lambda a, b: a + b)

    def running(block: Column, first: Column) -> Column:
        state = F.struct(first.alias("at"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(
            block,
            state,
            lambda s, size: F.struct(
                (s["at"] + size).alias("at"), F.concat(s["seen"], F.array(s["at"])).alias("seen")
            ),
            lambda s: s["seen"],
        )

    count = F.size(sizes)
    blocks = F.transform(
        F.sequence(zero, F.floor((count - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK)),
    )
    many = F.flatten(
        F.transform(blocks, lambda block, b: running(block, total(F.slice(sizes, F.lit(1), b * _BLOCK))))
    )
    return F.when(count <= _BLOCK, running(sizes, zero)).otherwise(many)


def _valid_iban(match: Column) -> Column:
    """The number's remainder by 97 is 1, with letters as 10 to 35 and the first four characters last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return (
        F.aggregate(
            F.split(turned, ""),
            F.lit(0),
            lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
            .when(c.between("A", "Z"), (rest * 100 + F.ascii(c) - 55) % 97)
            .otherwise(rest),
        )
        == 1
    )


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        def small(part: Column) -> Column:
            plain = F.ltrim(part, F.lit("0"))  # leading zeros don't change a part's value
            return (F.length(plain) <= 3) & (F.coalesce(plain.try_cast("int"), F.lit(0)) <= 255)

        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _valid_iban(match)
    return F.lit(True)


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace column ``text`` by ``spans``: what was found, by start and then in the order of ``kinds``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    ``score`` (0 to 1).  Spans of one kind don't overlap; those of different
    kinds may.  A null text has no spans.  Rows are independent: no shuffle.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.struct(*kept).alias("row") if kept else F.lit(None).alias("row"),
        *(F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)).alias(f"m{i}") for i, k in enumerate(kinds)),
        body.alias("body"),
    )
    # Text between matches is only wanted where there is a match.
    cut = found.select(
        "row",
        *(f"m{i}" for i in range(len(kinds))),
        *(
            F.when(F.size(f"m{i}") > 0, F.transform(F.split("body", k.pattern, -1), lambda gap: F.struct(
                F.length(gap).alias("size"), F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).alias("before")
            ))).alias(f"g{i}")
            for i, k in enumerate(kinds)
        ),
    )

    def spans(i: int, kind: Kind) -> Column:
        matches, gaps = F.col(f"m{i}"), F.slice(F.col(f"g{i}"), F.lit(1), F.size(f"m{i}"))
        sizes = F.zip_with(matches, gaps, lambda m, g: F.length(m) + g["size"])
        parts = F.arrays_zip(matches.alias("match"), gaps.alias("gap"), match_starts(sizes).alias("at"))

        def span(p: Column) -> Column:
            near = F.regexp_like(p["gap"]["before"], F.lit(rf"\b(?:{kind.context})\b"))
            start = p["at"] + p["gap"]["size"]
            return F.struct(
                start.alias("start"),
                F.lit(i).alias("order"),
                (start + F.length(p["match"])).alias("end"),
                F.lit(kind.name).alias("kind"),
                F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"),
            )

        valid = F.filter(parts, lambda p: _valid(kind.name, p["match"]))
        scored = F.filter(F.transform(valid, span), lambda s: s["score"] >= kind.least)
        return F.when(F.size(matches) > 0, scored)

    every = F.sort_array(F.flatten(F.array_compact(F.array(*(spans(i, k) for i, k in enumerate(kinds))))))
    plain = F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"]))
    return cut.select(*((["row.*"]) if kept else []), plain.alias("spans"))

