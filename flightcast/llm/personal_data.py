"""Personal data in texts, found with Spark SQL expressions only.

Regular expressions propose spans, checksums and value ranges confirm them, and words near a span raise its
score.  The kinds are e-mail addresses, IPv4 addresses, payment cards (Luhn), international phone numbers, bank
account numbers (IBAN, mod 97), and two weak kinds that only nearby words can confirm: national phone numbers
and nine-digit identity numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# Matches of one text whose positions are added up together.
BLOCK = 256
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _card(hit: Column) -> Column:
    return F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit))


def _phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def _iban(hit: Column) -> Column:
    compact = F.regexp_replace(hit, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(compact).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: ``hint`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
# Possessive quantifiers keep every pattern linear in the length of the text; \G lets a match begin where the
# previous one ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda hit: F.lit(True), 0.7, "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda hit: hit.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, "address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]",
         _card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _phone, 0.6, "phone|call|mobile|tel|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", _iban, 0.7, "iban|account|bank|transfer"),
    Kind("national_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
         r"[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}", lambda hit: F.lit(True), 0.3, "phone|call|mobile|tel|fax"),
    Kind("identity_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
         lambda hit: ~hit.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security|tax|identity"),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(sizes: Column, start: Column) -> Column:
    """For each size the sum of ``start`` and all sizes up to it."""
    def step(sums: Column, size: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + size)

    return F.slice(F.aggregate(sizes, F.array(start), step), F.lit(2), F.size(sizes))


def _ends(sizes: Column) -> Column:
    """Running sums of ``sizes``, in blocks: an array that grows by one copies all it holds each time."""
    zero = F.lit(0).cast("bigint")

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, size: total + size))
        starts = F.concat(F.array(zero), _running(totals, zero))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), _running))

    numbers = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    return _let(F.transform(numbers, lambda i: F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK))), joined)


def _spans_of(text: Column, kind: Kind, threshold: float) -> Column:
    """Confirmed spans of one kind, leftmost first; the texts between the matches give the positions."""
    def span(piece: Column) -> Column:
        nearby = F.concat_ws(" ", F.right(piece["gap"], F.lit(CONTEXT_CHARS)), F.left(piece["next"], F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(F.lower(nearby).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), (piece["end"] - F.length(piece["hit"])).alias("start"),
                        piece["end"].alias("end"), score.alias("score"))

    def spans(found: Column) -> Column:
        gaps, hits = found["gaps"], found["hits"]
        lengths = F.zip_with(gaps, hits, lambda gap, hit: (F.length(gap) + F.coalesce(F.length(hit), F.lit(0))).cast("bigint"))
        pieces = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"),
                              _let(lengths, _ends).alias("end"))
        valid = F.filter(pieces, lambda piece: piece["hit"].isNotNull() & kind.valid(piece["hit"]))
        return F.filter(F.transform(valid, span), lambda s: s["score"] >= threshold).cast(SPANS_TYPE)

    found = F.struct(F.split(text, kind.pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits"))
    return F.when(text.rlike(kind.hint), _let(found, spans)).otherwise(F.array().cast(SPANS_TYPE))


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data",
                       threshold: float = 0.5) -> DataFrame:
    """``docs`` with the personal data of each whole text as an array of (kind, start, end, score).

    Positions are code points, end exclusive; spans are ordered by kind as in ``KINDS``, then start.  A null or
    empty text has an empty array.  A column named ``into`` is replaced; all others and all rows stay.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans_of(column, kind, threshold) for kind in KINDS]))
