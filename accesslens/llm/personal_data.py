"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is one projection of built-in expressions: no row leaves its task,
so a text costs the same whatever else the table holds.  A pattern's matches
and the text between them give each span's place by running sums.  Patterns
never scan a run of characters more than a few times, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256
NEARBY = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column, fewest: int, most: int) -> Column:
    """Whether a text's digits are that many and pass the Luhn checksum."""
    return F.length(_digits(text)).between(fewest, most) & F.call_function("luhn_check", _digits(text))


def passes_mod_97(text: Column) -> Column:
    """Whether an account number is 1 modulo 97, its first four characters put last and A-Z read as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    chars = F.filter(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    value = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(chars, F.lit(0), step) == 1)


def _each_at_most_255(text: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return text.rlike(rf"^{part}(?:\.{part}){{3}}$")


@dataclass(frozen=True)
class Rule:
    """What proposes a kind of span, what confirms it, and how sure it is without and with a context word nearby."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


PHONE_WORDS = r"phone|mobile|\bcall|\btel\b|\bfax|telefon|handy|\banruf|téléphone|portable|teléfono|móvil"
CARD_WORDS = r"\bcard|credit|visa|master|amex|karte|carte|tarjeta"

#: Spans that count wherever they stand.  Local parts start where their run of characters does, or after the last match.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        r"mail|contact|write to|@",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _each_at_most_255, 0.6, r"\bip\b|address|server|host|adresse|dirección"),
    Rule("card", r"[0-9](?:[ -]?[0-9]){15,}+", lambda m: passes_luhn(m, 16, 19), 0.8, CARD_WORDS),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.7, PHONE_WORDS),
)

#: Spans that need a checksum or a context word to count.
MORE_RULES = (
    Rule("card", r"(?<![0-9A-Za-z])[0-9]{16}(?![0-9A-Za-z])", lambda m: passes_luhn(m, 16, 16), 0.6, CARD_WORDS),
    Rule("card", r"(?<![0-9A-Za-z])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9A-Za-z])", lambda m: passes_luhn(m, 15, 15), 0.3, CARD_WORDS),
    Rule(
        "phone",
        r"(?<![0-9A-Za-z+.-])\(?0[0-9][ ()/.0-9-]{5,}[0-9](?![0-9A-Za-z])",
        lambda m: F.length(_digits(m)).between(8, 13),
        0.3,
        PHONE_WORDS,
    ),
    Rule("iban", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]){11,30}+(?![0-9A-Za-z])", passes_mod_97, 0.8, r"iban|account|konto|compte|cuenta"),
    Rule("ssn", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security"),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """The sum of each entry and all before it, block by block: long arrays cost little more than their length."""
    total = lambda v: F.aggregate(v, F.lit(0), lambda a, b: a + b)
    block = lambda v, b: F.slice(v, b * BLOCK + 1, F.lit(BLOCK))

    def within(v: Column, sums: Column) -> Column:
        one = lambda b, base: _let(block(v, b), lambda own: F.transform(own, lambda _, i: base + total(F.slice(own, F.lit(1), i + 1))))
        return F.flatten(F.transform(sums, lambda _, b: _let(total(F.slice(sums, F.lit(1), b)), lambda base: one(b, base))))

    sums = lambda v: F.transform(F.sequence(F.lit(0), ((F.size(v) - 1) / BLOCK).cast("int")), lambda b: total(block(v, b)))
    return _let(numbers, lambda v: _let(sums(v), lambda s: within(v, s)))


SPAN = "array<struct<place:int,start:int,end:int,kind:string,score:double,base:boolean>>"


def _proposed(text: Column, rule: Rule, place: int, base: bool) -> Column:
    """The confirmed spans of one rule, with their scores."""

    def spans(found: Column, between: Column, ends: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(between, i), F.lit(NEARBY)), F.left(F.get(between, i + 1), F.lit(NEARBY // 2)))
            score = F.lit(rule.score) + F.when(F.lower(near).rlike(rule.context), 0.3).otherwise(0.0)
            end = F.get(ends, i)
            return F.when(
                rule.confirm(match),
                F.struct(
                    F.lit(place).alias("place"),
                    (end - F.length(match)).alias("start"),
                    end.alias("end"),
                    F.lit(rule.kind).alias("kind"),
                    F.least(score, F.lit(1.0)).alias("score"),
                    F.lit(base).alias("base"),
                ),
            )

        return F.array_compact(F.transform(found, span)).cast(SPAN)

    def placed(found: Column) -> Column:
        between = F.split(text, rule.pattern, -1)
        lengths = lambda g: running_sums(F.transform(found, lambda m, i: F.length(F.get(g, i)) + F.length(m)))
        return F.when(F.size(found) > 0, _let(between, lambda g: _let(lengths(g), lambda ends: spans(found, g, ends)))).otherwise(
            F.array().cast(SPAN)
        )

    return _let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), placed)


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base_rules: Sequence[Rule] = BASE_RULES,
    more_rules: Sequence[Rule] = MORE_RULES,
    min_score: float = 0.5,
) -> DataFrame:
    """``id_col`` and ``spans`` of every row of ``docs``.

    A span has its ``kind``, ``start`` and ``end`` (code points from 0, end
    exclusive), its ``score`` from 0 to 1, and ``base``, whether a base rule
    found it.  Of each rule the leftmost matches that don't overlap are taken
    and failing ones dropped.  Spans of ``more_rules`` need ``min_score`` and
    must not overlap a base span.  Spans are in order of kind, as the rules
    first name it, and start.  Null and empty texts have none.  Repeated rows
    and missing identifiers stay; other columns are ignored.
    """
    kinds = list(dict.fromkeys(r.kind for r in [*base_rules, *more_rules]))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = lambda rules, base: F.concat(F.array().cast(SPAN), *[_proposed(text, r, kinds.index(r.kind), base) for r in rules])

    def joined(base: Column) -> Column:
        fits = lambda x: (x["score"] >= min_score) & ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
        return F.array_sort(F.array_distinct(F.concat(base, F.filter(found(more_rules, False), fits))))

    # A generator keeps the optimizer from copying the expression to every place that reads the spans.
    return docs.select(F.col(id_col), F.explode(F.array(_let(found(base_rules, True), joined))).alias("spans"))
