"""Finds personal data: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import keyed_texts
from tillsight.llm.text_spans import let, match_spans


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.substring(text, at, F.lit(1)))


def passes_luhn(match: Column) -> Column:
    """The check digit rule of payment cards, over the digits of ``match``."""
    return let(F.reverse(_digits(match)), lambda digits: F.aggregate(
        F.transform(_characters(digits), lambda d, at: let(d.cast("int") * (1 + at % 2), lambda n: n - F.when(n > 9, 9).otherwise(0))),
        F.lit(0), lambda total, n: total + n,
    ) % 10 == 0)


def passes_mod_97(match: Column) -> Column:
    """The check of international bank account numbers: the first four
    characters go last, letters count from 10, the remainder by 97 is 1."""
    return let(F.regexp_replace(match, " ", ""), lambda number: F.aggregate(
        _characters(F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 4))),
        F.lit(0), lambda rest, c: F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    ) == 1)


@dataclass(frozen=True)
class Detector:
    """``pattern`` proposes spans, ``confirm`` checks the matched text, and a
    word like ``context`` shortly before it raises the ``score``."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
#: Every pattern starts only where a run of its characters starts (or the last match ended), so no
#: text is scanned more than once. Card numbers are whole runs of digits with single separators.
DETECTORS = (
    Detector("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
             lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel"),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
             lambda m: F.forall(F.split(m, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(999)) <= 255),
             0.5, r"\bip\b|address|host|server|adresse"),
    Detector("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
             passes_luhn, 0.8, "card|visa|credit|karte|tarjeta|carte"),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]",
             lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|tel|fon|mobil"),
    Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
             passes_mod_97, 0.9, "iban|account|konto|cuenta|compte"),
)
CONTEXT_BONUS = 0.1


def find_personal_data(docs: DataFrame, detectors: tuple[Detector, ...] = DETECTORS) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``found`` of every row.

    ``found`` lists the confirmed spans: ``start`` and exclusive ``stop`` in code
    points, ``order`` (the place of its detector), ``kind``, ``match`` and
    ``score`` from 0 to 1. Spans of one kind never overlap; a match that fails its
    check is dropped as a whole. A null text has none. Repeated rows are searched
    each on their own.
    """
    text = F.col("text")

    def spans(order: int, detector: Detector) -> Column:
        return F.transform(
            F.filter(match_spans(text, detector.pattern), lambda s: detector.confirm(s["match"])),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(order).alias("order"), s["stop"].alias("stop"),
                F.lit(detector.kind).alias("kind"), s["match"].alias("match"),
                F.round(detector.score + F.when(F.lower(s["before"]).rlike(detector.context), CONTEXT_BONUS).otherwise(0.0), 2).alias("score"),
            ),
        )

    return keyed_texts(docs).select(
        "doc_id", "text_key", F.array_sort(F.concat(*(spans(i, d) for i, d in enumerate(detectors)))).alias("found")
    )
