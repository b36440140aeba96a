"""Text cleaning and coercion of exported values.

Coercion never fails a job: text that does not parse becomes null, like a
spreadsheet's coerce-to-missing parse. ANSI casts are therefore always ``try_``
variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip``: the characters Python's ``str.isspace`` accepts
# (tab, line feed, vertical tab, form feed, carriage return, file/group/record/unit
# separators, space, next line, no-break space, ogham space mark, en quad through
# hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space).
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# The two timestamp layouts the invoice export uses.
INVOICE_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm")

# Decimal text: optional sign, digits, optional fraction. Anything else
# (NaN, thousands separators, currency signs, exponents) is not a number.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def parse_decimal(col: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Parse decimal text; empty, NaN or junk text gives null."""
    s = strip(col)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast(f"decimal({precision},{scale})"))


def parse_double(col: Column | str) -> Column:
    """Parse decimal text as double; empty, NaN or junk text gives null."""
    s = strip(col)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def parse_invoice_timestamp(col: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM'; impossible dates and junk give null."""
    c = _c(col)
    parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in INVOICE_DATE_FORMATS]
    return F.coalesce(*parsed)


def round_half_even_to_int_text(col: Column) -> Column:
    """Round a decimal half to even and print it as integer text ('12345.5' -> '12346')."""
    return F.bround(col, 0).cast("decimal(38,0)").cast("string")
