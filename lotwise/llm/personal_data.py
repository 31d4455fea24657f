"""Personal data in text, found with native Spark expressions only.

A regular expression per kind proposes spans, a validator (value range, digit count, Luhn or mod-97) confirms them, and
words near a span raise its score. Spans that score under the threshold are left out; e-mail and IP addresses, card
numbers and international phone numbers that their validator confirms always reach it.

The patterns are written so that each character of a text is tried a bounded number of times, however long its runs of
letters or digits are: a match may only begin where such a run does, and repetitions give back a few characters at most.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT = 0.25  # added to the score of a span with a fitting word near it
NEAR = 40  # characters before and after a span in which such a word counts
_DIGITS = "0123456789"
_SPAN = "array<struct<kind:string,start:int,stop:int,score:double>>"


# The characters of an account number (IBAN) by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four or in one piece, as long as their country has them; of other countries, any length."""

    def body(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = [f"(?:{names.replace(' ', '|')})[0-9]{{2}}{body(length)}" for length, names in _IBAN_LENGTHS.items()]
    others = f"(?!{'|'.join(_IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}+(?: ?[A-Z0-9]{{1,3}})?+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, others])})(?![A-Za-z0-9])"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a text of up to 20 digits passes the Luhn check."""
    padded = F.lpad(number, 20, "0")
    digit = lambda i: F.substr(padded, i, F.lit(1))
    # From the right, every second digit counts double, less nine if that has two digits.
    worth = lambda i: F.when(i % 2 == 1, F.translate(digit(i), _DIGITS, "0246813579")).otherwise(digit(i)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number of capitals and digits passes the mod-97 check: its value with the head moved last is 1."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    worth = lambda c: F.instr(F.lit(_DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    add = lambda rest, c: (rest * F.when(worth(c) > 9, 100).otherwise(10) + worth(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is proposed, confirmed and scored."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    mark: str  # a pattern that every text with a match contains, and that is quick to look for


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.75,
        "mail|contact|write|reply",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda found: found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$"),
        0.5,
        "address|host|server|client|login|ip",
        r"[0-9]\.[0-9]",
    ),
    Kind(
        "card",
        # A whole run of 13 to 19 digits with at most one separator between two.
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){12,18}+(?![ -]?[0-9])",
        lambda found: luhn(_digits(found)),
        0.7,
        "card|visa|credit|debit|payment",
        "[0-9][0-9 -]{11}",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(9, 15),
        0.6,
        "phone|call|tel|mobile|fax",
        r"\+[0-9]",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        lambda found: mod97(F.replace(found, F.lit(" "), F.lit(""))),
        0.75,
        "iban|account|bank|transfer",
        "[A-Z]{2}[0-9]{2}",
    ),
    Kind(
        # Without a country code a number is personal only where the text says so. Behind the area code come groups like
        # 123 45 67 or 1234 5678, or one group, and perhaps an extension.
        "local_phone",
        r"(?<![0-9+(.-])(?<![0-9)] )\(?+0[0-9]{1,4}\)?+[ -]?+"
        r"(?:[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}|[0-9]{3,5}+[ -][0-9]{2,5}+|[0-9]{5,9}+)(?:-[0-9]{1,4}+)?+(?![.-]?[0-9])",
        lambda found: F.length(_digits(found)).between(9, 12),
        0.3,
        "phone|call|tel|mobile|fax",
        "0[0-9]",
    ),
]
BASE_KINDS = [k.name for k in KINDS[:4]]


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind that score high enough, in text order."""
    # The text between matches gives their places; its ends are the words near them.
    between = F.split(text, kind.pattern, -1)
    rows = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
        between.alias("before"),
        F.slice(between, F.lit(2), F.greatest(F.size(between), F.lit(1))).alias("after"),
    )
    fits = lambda part: F.coalesce(part.rlike(f"(?i)(?:{kind.context})"), F.lit(False))

    def add(state: Column, row: Column) -> Column:
        found, start = row["found"], state["at"] + F.length(row["before"])
        near = fits(F.right(row["before"], F.lit(NEAR))) | fits(F.left(row["after"], F.lit(NEAR)))
        score = F.lit(kind.score) + F.when(near, CONTEXT).otherwise(0.0)
        stop = start + F.length(found)
        span = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), stop.alias("stop"), score.alias("score")
        )
        kept = found.isNotNull() & (score >= THRESHOLD) & kind.confirmed(found)
        spans = F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(stop, start).alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(kind.mark), F.aggregate(rows, first, add, lambda state: state["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with column ``out``: an array of spans (kind, start, stop, score), by kind, then start.

    Places count characters (code points), the end exclusive. Null and empty texts have no spans. Rows and all other
    columns stay as they are; a column that is already called ``out`` is replaced.
    """
    return docs.withColumn(out, F.concat(*[_spans(F.coalesce(F.col(text), F.lit("")), kind) for kind in KINDS]))
