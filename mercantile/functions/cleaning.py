"""Column-level cleaning rules.

Every rule is a pure function from Columns to a Column built only from
``pyspark.sql.functions``, so it runs inside whole-stage codegen and can be
reused in any projection.  Rules are NULL-safe: a NULL input takes the
documented fallback instead of raising, and arithmetic is widened to 64 bits
so that ANSI mode never overflows on raw integers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "N/A"

# Code tables of the CRM source: raw code (after trimming and upper-casing) -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Other Sales"}
# Spelled-out ERP gender values (letters only, upper case) -> label.
GENDER_WORDS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country codes of the ERP location source (letters only, upper case) -> country name.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Loose country spellings: substring (any case) -> canonical name; the first match wins.
COUNTRY_PATTERNS = (("germany", "Germany"), ("states", "United States"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and carriage returns stay."""
    return F.trim(_col(c))


def decode(c: Column | str, mapping: Mapping[str, str], default: str | None = UNKNOWN) -> Column:
    """Map a code to its label after trimming spaces and upper-casing.

    Anything not in ``mapping``, including NULL and '', becomes ``default``.
    """
    key = F.upper(trim_spaces(c))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(key == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_marital(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_gender(c: Column | str) -> Column:
    return decode(c, GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def letters_only(c: Column | str) -> Column:
    """Upper-case and keep the ASCII letters A-Z."""
    return F.regexp_replace(F.upper(_col(c)), "[^A-Z]", "")


def normalize_gender(c: Column | str) -> Column:
    """ERP gender: M, MALE -> Male; F, FEMALE -> Female (case, spaces, CR ignored); else N/A."""
    return decode(letters_only(c), GENDER_WORDS)


def category_id(product_key: Column | str) -> Column:
    """Characters 1-5 of the raw product key, with '-' made '_'."""
    return F.translate(F.substring(_col(product_key), 1, 5), "-", "_")


def product_number(product_key: Column | str) -> Column:
    """Characters 7 to the end of the raw product key ('' when shorter)."""
    return F.substr(_col(product_key), F.lit(7))


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def fill_null(c: Column | str, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: Column | str) -> Column:
    """A yyyymmdd integer as a date; NULL unless positive, 8 digits and a real calendar day.

    Integer arithmetic feeds ``try_make_timestamp_ntz``, which yields NULL for an
    impossible day; no string formatting or pattern parsing is involved.
    """
    c = _col(c).cast("long")
    eight_digits = (c >= 10000000) & (c <= 99999999)
    year = (c / 10000).cast("int")
    month = ((c / 100).cast("int") % 100).cast("int")
    day = (c % 100).cast("int")
    return F.when(eight_digits, F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))))


def repair_sales(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount: |price| * qty when both are known and price is not 0, else a positive raw amount.

    Returns a BIGINT; NULL when neither source is usable.
    """
    s, q, p = _col(sales).cast("long"), _col(qty).cast("long"), _col(price).cast("long")
    return (
        F.when(p.isNotNull() & q.isNotNull() & (p != 0), F.abs(p) * q)
        .when(s > 0, s)
    )


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: |price| when known and not 0, else positive sales / |qty| rounded half up.

    Returns an INT; NULL when neither source is usable or the value does not fit.
    """
    s, q, p = _col(sales).cast("long"), _col(qty).cast("long"), _col(price).cast("long")
    abs_q = F.abs(q)
    # Half-up rounding of a positive quotient: floor((2s + |q|) / 2|q|); never divides by 0.
    derived = F.floor(F.try_divide(2 * s + abs_q, 2 * abs_q))
    value = (
        F.when(p.isNotNull() & (p != 0), F.abs(p))
        .when((s > 0) & q.isNotNull() & (q != 0), derived)
    )
    return value.try_cast("int")


def repair_sales_as_written(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """The older repair: recompute when sales is missing, not positive or inconsistent, else keep the *price*."""
    s, q, p = _col(sales).cast("long"), _col(qty).cast("long"), _col(price).cast("long")
    recomputed = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != recomputed), recomputed).otherwise(p)


def repair_price_as_written(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """The older price rule: raw sales / qty (half away from zero) when price is missing,
    not positive, or differs from sales / |qty|; otherwise the raw price."""
    s, q, p = _col(sales).cast("long"), _col(qty).cast("long"), _col(price).cast("long")
    quotient = F.round(
        F.try_divide(s.cast("decimal(20,0)"), F.when(q != 0, q).cast("decimal(20,0)")), 0
    )
    mismatch = s.isNotNull() & q.isNotNull() & (q != 0) & (p * F.abs(q) != s)
    return F.when(p.isNull() | (p <= 0) | mismatch, quotient.try_cast("int")).otherwise(p.try_cast("int"))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` in any letter case."""
    return F.regexp_replace(_col(c), "^(?i)" + _escape_regex(prefix), "")


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def null_future_dates(c: Column | str, as_of) -> Column:
    """Keep dates on or before ``as_of``; later ones become NULL. Very old dates are kept."""
    c = _col(c)
    return F.when(c <= F.lit(as_of), c)


def strip_separators(c: Column | str, chars: str = "-") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def canonicalize_country(c: Column | str) -> Column:
    """Loose country spellings: contains 'germany' -> Germany, contains 'states' -> United States, else as is."""
    c = _col(c)
    expr = None
    for needle, label in COUNTRY_PATTERNS:
        test = c.ilike(f"%{needle}%")
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(c)


def normalize_country(c: Column | str) -> Column:
    """Country name from a code or a loose spelling.

    Carriage returns are dropped; an empty or missing value is N/A; the codes
    DE, US and USA (letters only, any case) are expanded; otherwise the value
    without surrounding spaces is canonicalized by substring, keeping its case.
    """
    t = F.regexp_replace(_col(c), "\r", "")
    letters = letters_only(t)
    expr = F.when(t.isNull() | (letters == F.lit("")), F.lit(UNKNOWN))
    for code, name in COUNTRY_CODES.items():
        expr = expr.when(letters == F.lit(code), F.lit(name))
    return expr.otherwise(canonicalize_country(trim_spaces(t)))


def normalize_flag(c: Column | str) -> Column:
    """Yes/No flag: 'No' when the value contains 'no' in any case, else 'Yes' (NULL included)."""
    return F.when(_col(c).ilike("%no%"), F.lit("No")).otherwise(F.lit("Yes"))


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """``primary`` unless it is unknown; then ``fallback``; then ``unknown``."""
    primary = _col(primary)
    return F.when(primary != F.lit(UNKNOWN), primary).otherwise(F.coalesce(_col(fallback), F.lit(unknown)))
