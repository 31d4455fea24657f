"""Text parsing expressions: numbers in page text, relative ages, city names, literal removal.

All are native Spark column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s, separators, and the file separators.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_TRIM = rf"(?U)^{_WS}+|{_WS}+$"

# A plain decimal number: digits with an optional fraction, or a fraction alone.
_PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_SIGNED_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Seconds per unit of the site's relative ages; the unit word is matched by these prefixes.
AGE_UNIT_SECONDS = {"day": 86400, "hr": 3600, "hour": 3600, "min": 60, "week": 604800}
_AGE_PATTERN = r"(?i)([0-9]+(?:\.[0-9]+)?)[\s\x{a0}\x{2007}\x{202f}]*(day|hour|hr|min|week)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs and no-break spaces included."""
    return F.regexp_replace(_col(c), _TRIM, "")


def blank_to_null(c: Column | str) -> Column:
    """The empty string as null; anything else unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def _read_number(digits: Column, pattern: str) -> Column:
    return F.when(digits.rlike(pattern), digits.try_cast("double"))


def number_from_text(c: Column | str) -> Column:
    """Keep digits and dots, then read a decimal number: 'PKR 2,850,000' is 2850000, 'Call' and '1.2.3' are null.

    Unit words are discarded, so 'PKR 28.5 lacs' reads 28.5.
    """
    return _read_number(F.regexp_replace(_col(c), r"[^0-9.]", ""), _PLAIN_NUMBER)


def full_price_from_text(c: Column | str) -> Column:
    """A price with its unit word, in whole rupees: 'PKR 28.5 lacs' is 2850000, 'PKR 0.95 crore' 9500000, 'Call' null."""
    unit = F.lower(_col(c))
    scale = F.when(unit.contains("crore"), 10_000_000).when(unit.contains("lac") | unit.contains("lakh"), 100_000)
    return F.round(number_from_text(c) * F.coalesce(scale, F.lit(1)))


def seed_price_from_text(c: Column | str) -> Column:
    """The first-snapshot rule for prices: keep digits, dots and minus signs, then read a number."""
    return _read_number(F.regexp_replace(_col(c), r"[^0-9.\-]", ""), _SIGNED_NUMBER)


def seed_count_from_text(c: Column | str) -> Column:
    """The first-snapshot rule for mileage and engine: keep digits only, so '1.3 L' reads 13."""
    return _read_number(F.regexp_replace(_col(c), r"[^0-9]", ""), _PLAIN_NUMBER)


def relative_age_seconds(c: Column | str) -> Column:
    """Seconds in an age text such as 'Updated 2 hours ago'.

    The first number followed by a unit starting with day, hr, hour, min or week counts, in any case; anything else,
    months and null included, is zero.
    """
    c = _col(c)
    number = F.regexp_extract(c, _AGE_PATTERN, 1)
    unit = F.lower(F.regexp_extract(c, _AGE_PATTERN, 2))
    per_unit = F.create_map(*[x for k, v in AGE_UNIT_SECONDS.items() for x in (F.lit(k), F.lit(v))])
    seconds = number.try_cast("double") * F.try_element_at(per_unit, unit).cast("double")
    return F.coalesce(seconds, F.lit(0.0))


def minus_seconds(ts: Column | str, seconds: Column) -> Column:
    """``ts`` moved back by a number of seconds, to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", -micros, _col(ts))


def title_case_words(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters (any script) and lower-case the rest of it."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
    )
    return F.array_join(fixed, "")


def normalise_city(c: Column | str) -> Column:
    """Missing city becomes 'Unknown'; white space around it is removed and its words are title-cased."""
    return F.coalesce(title_case_words(strip_ws(c)), F.lit("Unknown"))


def remove_literals(c: Column | str, *literals: str) -> Column:
    """Delete each literal text, then strip white space."""
    out = _col(c)
    for lit in literals:
        out = F.replace(out, F.lit(lit), F.lit(""))
    return strip_ws(out)
