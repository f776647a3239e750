"""Finding and masking personal data with column expressions only.

Regular expressions propose spans, checksums (Luhn for payment cards, modulo
97 for bank accounts) and value ranges confirm them, and words near a span
raise its score.  The patterns use possessive quantifiers and look-behinds so
that they match the same text as their plain forms in linear time, without
recursion, on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import bind, blocks_of, running_totals

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
# Characters before and after a span that are searched for context words.
CONTEXT_CHARS = 48


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def total(value: Column) -> Column:
        size = F.length(value)
        return F.aggregate(
            F.sequence(F.lit(1), size), F.lit(0),
            lambda acc, i: acc + bind(
                F.substring(value, i, F.lit(1)).cast("int") * (F.lit(1) + (size - i) % 2),
                lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.when(F.length(digits) == 0, F.lit(False)).otherwise(bind(digits, total) % 10 == 0)


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 modulo 97."""
    def remainder(value: Column) -> Column:
        turned = F.concat(F.substring(value, 5, 64), F.substring(value, 1, 4))
        return bind(turned, lambda t: F.aggregate(
            F.sequence(F.lit(1), F.length(t)), F.lit(0),
            lambda acc, i: bind(F.ascii(F.substring(t, i, F.lit(1))), lambda c:
                                F.when(c >= 65, acc * 100 + c - 55).otherwise(acc * 10 + c - 48)) % 97))
    compact = F.upper(F.regexp_replace(account, " ", ""))
    return bind(compact, remainder) == 1


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & passes_luhn(digits)


def _address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap pattern that every text holding such data matches.
    A confirmed span scores ``score``, plus 0.3 next to one of the context
    words; spans that score under 0.5 are not reported.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str


# Characters of an account number by country, without spaces.
IBAN_LENGTHS = {
    15: "NO", 16: "BE BI", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])"
                    for length, countries in IBAN_LENGTHS.items())

BASE_KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", None, 0.9, r"mail|contact|kontakt|correo"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"[0-9]\.[0-9]", _address, 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9](?:[\x20-]?+[0-9]){12}",
         _card, 0.7, r"card|visa|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.6, r"phone|call|tel|fax|mobil"),
)
ADDED_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})",
         r"[A-Z]{2}[0-9]{2}", passes_mod97, 0.7, r"iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         r"[0-9]-[0-9]{2}-[0-9]", None, 0.3, r"ssn|social security|tax id"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order, with code-point offsets.

    The text is split at the matches; summing the lengths of matches and of
    the gaps between them gives every offset in one pass.  The context of a
    span may reach over neighbouring matches, each at least two characters long.
    """
    reach, some = F.lit(CONTEXT_CHARS), CONTEXT_CHARS // 2

    def locate(gaps: Column, found: Column) -> Column:
        def context(i: Column) -> Column:
            before = F.transform(F.sequence(F.greatest(i - some, F.lit(0)), i), lambda k: F.concat(
                F.coalesce(F.right(F.get(found, k - 1), reach), F.lit("")), F.right(F.get(gaps, k), reach)))
            after = F.transform(F.sequence(i + 1, F.least(i + 1 + some, F.size(found))), lambda k: F.concat(
                F.left(F.get(gaps, k), reach), F.coalesce(F.left(F.get(found, k), reach), F.lit(""))))
            return F.lower(F.concat(F.right(F.array_join(before, ""), reach), F.lit(" "),
                                    F.left(F.array_join(after, ""), reach)))

        def span(match: Column, i: Column, end: Column) -> Column:
            score = F.lit(kind.score) + F.when(context(i).rlike(kind.context), 0.3).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), (end - F.length(match)).alias("start"),
                            end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))

        lengths = F.transform(found, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
        confirm = kind.confirm or (lambda match: F.lit(True))
        return bind(bind(lengths, running_totals), lambda ends: F.array_compact(F.transform(
            found, lambda match, i: F.when(confirm(match), span(match, i, F.get(ends, i))))))

    located = bind(F.split(text, kind.pattern, -1), lambda gaps: bind(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: locate(gaps, found)))
    return F.when(text.rlike(kind.hint), located).otherwise(F.array().cast(SPAN_TYPE))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.5) -> DataFrame:
    """One row per document: its id, its text and ``spans`` (kind, start, end, score).

    Spans are grouped by kind in the order of ``BASE_KINDS`` and
    ``ADDED_KINDS``, then ordered by start; offsets count code points and the
    end is exclusive.  NULL and empty texts have no spans.  Repeated rows give
    repeated results; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    per_kind = [_spans(text, kind) for kind in (*BASE_KINDS, *ADDED_KINDS)]
    return rows.select("doc_id", "text", F.filter(
        F.concat(*per_kind), lambda s: s["score"] >= min_score).alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Where spans overlap, the text they cover together is replaced once per
    span that reaches beyond the earlier ones.
    """
    def mask_block(done: Column, block: Column) -> Column:
        # Only the part of the text that the block covers is searched for its spans.
        last = F.array_max(F.transform(block, lambda span: span["end"]))
        part = F.substring(text, done["at"] + 1, F.greatest(last - done["at"], F.lit(0)))

        def step(acc: Column, span: Column, part: Column) -> Column:
            gap = F.substring(part, acc["at"] - done["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["end"] <= acc["at"], acc).otherwise(F.struct(
                span["end"].alias("at"), F.concat(acc["parts"], F.array(gap, tag)).alias("parts")))

        start = F.struct(done["at"].alias("at"), F.array().cast("array<string>").alias("parts"))
        return bind(part, lambda part: F.aggregate(
            block, start, lambda acc, span: step(acc, span, part),
            lambda acc: F.struct(acc["at"].alias("at"), F.concat(
                done["parts"], F.array(F.array_join(acc["parts"], ""))).alias("parts"))))

    def mask(ordered: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(blocks_of(ordered), start, mask_block, lambda acc: F.concat(
            F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))

    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(bind(by_start, mask))


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with personal data masked in the text column, all other columns unchanged."""
    text = F.col("row")[text_col]
    per_kind = [_spans(F.coalesce(text, F.lit("")), kind) for kind in (*BASE_KINDS, *ADDED_KINDS)]
    found = docs.select(F.struct("*").alias("row")).select("row", F.filter(
        F.concat(*per_kind), lambda s: s["score"] >= min_score).alias("spans"))
    return found.select(*(
        (mask_spans(text, F.col("spans")) if name == text_col else F.col("row")[name]).alias(name)
        for name in docs.columns))
