"""Column expressions that split and type delimited text strictly, inside the JVM.

A ``.csv`` line is comma-separated; a field wholly wrapped in double quotes may
hold commas and doubled quotes, and a quote inside an unquoted field is literal.
A ``.tbl`` line is pipe-separated without quoting and ends with one extra pipe.

Typing is strict: integers are base-10 digits with an optional minus sign and
must fit their type; decimals have at most two fraction digits and must fit
their precision; dates are real calendar days written ``yyyy-MM-dd``. Anything
else, surrounding spaces included, is a failure rather than a null or a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One csv field after its leading comma: a fully quoted field (closing quote
# followed by a comma or the end of the line) or a run of non-comma characters.
# Possessive quantifiers keep matching linear on long fields.
CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
QUOTED = r'^"(?:[^"]++|"")*+"$'

INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Days that exist in every year.
PLAIN_DATE = (
    r"[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)

BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
FIELD_COUNT = "field_count"


def csv_fields(line: Column) -> Column:
    """The fields of a comma-separated line, unquoted, as ``array<string>``."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(QUOTED),
            F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"'),
        ).otherwise(t),
    )


def tbl_fields(line: Column) -> Column:
    """The fields of a pipe-separated line that ends with a pipe; null when it does not."""
    tokens = F.split(line, r"\|", -1)
    return F.when(
        line.endswith("|"), F.slice(tokens, 1, F.size(tokens) - 1)
    )


def typed(token: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    """``(value, failure)`` for one field: the typed value and, when typing failed,
    the failure reason (null when it succeeded). Text fields never fail."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = token.try_cast(dtype)
        ok = token.rlike(INTEGER) & value.isNotNull()
        return value, F.when(~ok, F.lit(BAD_NUMBER))
    if isinstance(dtype, T.DecimalType):
        value = token.try_cast(dtype)
        ok = token.rlike(DECIMAL) & value.isNotNull()
        return value, F.when(~ok, F.lit(BAD_NUMBER))
    if isinstance(dtype, T.DateType):
        value = token.try_cast(dtype)
        ok = token.rlike(DATE) & value.isNotNull()
        return value, F.when(~ok, F.lit(BAD_DATE))
    return token, None


def plain_field(dtype: T.DataType, separator: str) -> str:
    """A pattern of unquoted fields that :func:`typed` surely accepts, if not of all of them."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return f"-?[0-9]{{1,{18 if isinstance(dtype, T.LongType) else 9}}}"
    if isinstance(dtype, T.DecimalType):
        return rf"-?[0-9]{{1,{dtype.precision - dtype.scale}}}(?:\.[0-9]{{1,2}})?"
    if isinstance(dtype, T.DateType):
        return PLAIN_DATE
    return f'[^{separator}"\\r\\n]*+'
