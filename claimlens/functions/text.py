"""Column expressions shared by the jobs. All but name_key run inside the JVM."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading or trailing whitespace of any kind. Spark's trim removes only the space
# character; Java's Unicode-aware \s matches what a Python str.strip() removes
# for the text this register holds, no-break spaces too.
USTRIP_PATTERN = r"(?U)^\s+|\s+$"


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind, no-break spaces too."""
    return F.regexp_replace(col_of(c), USTRIP_PATTERN, "")


def space_trim(c: Column | str) -> Column:
    """Remove leading and trailing space characters only (not tabs or NBSP)."""
    return F.trim(col_of(c))


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def digits_to_bigint(c: Column | str) -> Column:
    """All ASCII digits of the text run together, as bigint; NULL when none or too big."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return blank_to_null(digits).try_cast("bigint")


# Characters dropped from money text before it is read: ASCII whitespace,
# no-break spaces and the thousands dot. The class reads the same in Java and RE2.
AMOUNT_NOISE = r"[\s\x{00A0}\x{2007}\x{202F}.]"


def parse_amount(c: Column | str) -> Column:
    """Money text such as 'R$ 1.234,56' as decimal(18,2); NULL when it does not parse.

    'R$', whitespace and thousands dots are removed and the comma read as the
    decimal point. Anything that is not then a plain decimal number gives NULL.
    """
    s = F.regexp_replace(F.replace(col_of(c), F.lit("R$"), F.lit("")), AMOUNT_NOISE, "")
    s = F.replace(s, F.lit(","), F.lit("."))
    return F.when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), s.try_cast("decimal(18,2)"))


def _utc_parts(c: Column):
    micros = F.unix_micros(col_of(c))
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    day = F.floor(secs / F.lit(86_400))
    sod = secs - day * F.lit(86_400)
    return day, sod, frac


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    day, _, _ = _utc_parts(c)
    return F.date_from_unix_date(day.cast("int"))


def utc_hour(c: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    secs = F.unix_seconds(col_of(c))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))


def utc_iso(c: Column | str) -> Column:
    """ISO-8601 UTC text with microseconds, e.g. 2026-03-02T00:09:27.000000Z."""
    day, sod, frac = _utc_parts(c)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
        frac.cast("int"),
    )


_WS_RUN = re.compile(r"\s+")


def name_key_py(name: str | None) -> str | None:
    """Matching key of a person's name: NFC, case-folded, whitespace runs as one space."""
    if name is None:
        return None
    s = unicodedata.normalize("NFC", name).casefold()
    return _WS_RUN.sub(" ", s).strip()


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Arrow-batched name_key_py; Spark has no Unicode normalization built in."""
    return names.map(name_key_py, na_action="ignore")
