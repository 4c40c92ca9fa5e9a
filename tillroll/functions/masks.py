"""Column expressions for contact masking and normalisation.

All masks are built from JVM string functions, which work on Unicode code points,
so they run inside whole-stage code generation with no Python in the row path.
Only Unicode NFC normalisation, which Spark lacks, uses an Arrow-batched pandas
function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character that is not a Unicode decimal digit (general category Nd).
NON_DIGITS = r"[^\p{Nd}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(email: Column | str) -> Column:
    """Keep the first character and everything from the first '@'; star the rest.

    Null stays null; a value with no '@' or starting with '@' (including '') is
    returned unchanged. The length is kept.
    """
    e = _col(email)
    at = F.instr(e, "@")
    masked = F.concat(F.substring(e, 1, 1), F.repeat(F.lit("*"), at - 2), F.substring(e, at, 1 << 30))
    return F.when(at > 1, masked).otherwise(e)


def phone_digits(phone: Column | str) -> Column:
    """The Unicode decimal digits of a value, in order."""
    return F.regexp_replace(_col(phone), NON_DIGITS, "")


def mask_phone(phone: Column | str) -> Column:
    """Stars for every digit except the last four, which are kept; punctuation dropped.

    Null stays null; a value without digits is unchanged; four digits or fewer
    become all stars.
    """
    p = _col(phone)
    digits = phone_digits(p)
    n = F.length(digits)
    return (F.when(n == 0, p)
            .when(n <= 4, F.repeat(F.lit("*"), n))
            .otherwise(F.concat(F.repeat(F.lit("*"), n - 4), F.substring(digits, -4, 4))))


def email_numbered(masked: Column | str, number: Column | str) -> Column:
    """Insert '+' and a number before the first '@' (or append them without one)."""
    m = _col(masked)
    tag = F.concat(F.lit("+"), _col(number).cast("string"))
    at = F.instr(m, "@")
    return F.when(at > 0, F.concat(F.substring(m, 1, at - 1), tag, F.substring(m, at, 1 << 30))
                  ).otherwise(F.concat(m, tag))


def phone_numbered(masked: Column | str, number: Column | str) -> Column:
    """Append a number from 1000 up to a masked phone; different numbers give different phones.

    A phone of stars alone could be read as one that ends in four digits and a shorter
    number. No number starts with 0, so a 0 after the fourth digit rules that out.
    """
    m, n = _col(masked), _col(number).cast("string")
    clear = F.concat(F.substring(n, 1, 4), F.lit("0"), F.substring(n, 5, 20))
    return F.concat(m, F.when(m.rlike(r"\p{Nd}$") | (F.length(n) < 8), n).otherwise(clear))


def email_suffixed(masked: Column | str, holder: Column | str) -> Column:
    """The masked email of the second, third, ... holder, numbered from 1000 up."""
    return email_numbered(masked, F.lit(998) + _col(holder))


def phone_suffixed(masked: Column | str, holder: Column | str) -> Column:
    """Append ``998 + holder`` to a masked phone."""
    return F.concat(_col(masked), (F.lit(998) + _col(holder)).cast("string"))


def email_outcome(email: Column | str) -> Column:
    """'missing' (null or empty), 'invalid' (no '@' or leading '@') or 'masked'."""
    e = _col(email)
    return (F.when(e.isNull() | (e == ""), "missing")
            .when(F.instr(e, "@") <= 1, "invalid").otherwise("masked"))


def phone_outcome(phone: Column | str) -> Column:
    """'missing' (null or empty), 'invalid' (no decimal digit) or 'masked'."""
    p = _col(phone)
    return (F.when(p.isNull() | (p == ""), "missing")
            .when(F.length(phone_digits(p)) == 0, "invalid").otherwise("masked"))


@F.pandas_udf(T.StringType())
def _nfc_lower(values: pd.Series) -> pd.Series:
    return values.str.strip(" ").str.normalize("NFC").str.lower()


def normalized_email(email: Column | str) -> Column:
    """Trimmed, NFC-normalised, lower-cased email; null when empty or without '@'."""
    norm = _nfc_lower(_col(email))
    return F.when((F.length(norm) > 0) & (F.instr(norm, "@") > 0), norm)


def normalized_phone(phone: Column | str, min_digits: int = 7) -> Column:
    """The decimal digits of a phone; null when there are fewer than ``min_digits``."""
    digits = phone_digits(phone)
    return F.when(F.length(digits) >= min_digits, digits)
