"""Text parsing and display formatting as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue dumps spell a missing field as this text.
MISSING_TEXT = "\\N"
# A plain integer: optional minus sign, then digits only, nothing around them.
PLAIN_INT_PATTERN = "\\A-?[0-9]+\\z"

# The same parsers are offered as SQL expression text (for selectExpr / F.expr): a wide
# projection then costs one call into the JVM per column instead of one per sub-expression.


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(name: str) -> str:
    return f"nullif(`{name}`, {sql_string(MISSING_TEXT)})"


def plain_int_sql(name: str) -> str:
    value = missing_sql(name)
    return f"CASE WHEN {value} RLIKE {sql_string(PLAIN_INT_PATTERN)} THEN try_cast({value} AS INT) END"


def split_list_sql(name: str) -> str:
    return f"split(coalesce({missing_sql(name)}, ''), ',')"


def missing(c: Column | str) -> Column:
    """The dump's ``\\N`` text becomes a real null; everything else is kept byte for byte."""
    if isinstance(c, str):
        return F.expr(missing_sql(c))
    return F.when(c == F.lit(MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def plain_int(c: Column | str) -> Column:
    """Text as int when it is a plain integer (optional minus, digits only), else null.

    ``Reality-TV`` in a runtime, blanks or decimals give null instead of failing the
    job; values outside the int range give null too.
    """
    if isinstance(c, str):
        return F.expr(plain_int_sql(c))
    c = missing(c)
    return F.when(c.rlike(PLAIN_INT_PATTERN), c.try_cast("int"))


def split_list(c: Column | str) -> Column:
    """Comma list to array; a missing list gives ``['']`` (one empty element)."""
    if isinstance(c, str):
        return F.expr(split_list_sql(c))
    return F.split(F.coalesce(missing(c), F.lit("")), ",")


def parse_list_literal(c: Column | str) -> Column:
    """A list stored as text, e.g. "['US', 'GB']" or '["US"]', to array<string>; unparsable text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.from_json(c, "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def _swap_separators(text: Column) -> Column:
    # format_number writes ',' between thousands and '.' before decimals; the
    # display convention is the other way round.
    return F.translate(text, ",.", ".,")


def money_text(c: Column | str) -> Column:
    """Whole-number money text with '.' between thousands and a ' US$' suffix."""
    c = F.col(c) if isinstance(c, str) else c
    whole = F.round(c, 0).cast("decimal(38,0)")
    return F.concat(_swap_separators(F.format_number(whole, 0)), F.lit(" US$"))


def decimal_text(c: Column | str, digits: int) -> Column:
    """Number with ``digits`` decimals, ',' as decimal mark and '.' between thousands.

    Rounds half away from zero on the number's shortest decimal form, so
    1234.5675 gives '1.234,568'.
    """
    c = F.col(c) if isinstance(c, str) else c
    rounded = F.round(c, digits).cast(f"decimal(38,{digits})")
    return _swap_separators(F.format_number(rounded, digits))


def one_decimal(c: Column | str) -> Column:
    """Number with exactly one decimal, e.g. 31250 -> '31250.0', 7.25 -> '7.3'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%.1f", F.round(c.cast("double"), 1))


def joined_entries(entries: Column, label: str, value: str, sep: str = "<br>") -> Column:
    """Join an array of structs to 'label (value)' entries separated by ``sep``."""
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e[label], F.lit(" ("), one_decimal(e[value]), F.lit(")"))),
        sep,
    )
