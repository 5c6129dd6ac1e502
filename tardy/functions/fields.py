"""Splitting feed lines into positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based field positions of the feed.
REASON = 5
EVENT_TIME = 7
AREA = 9
COMPANY = 10
DELAY = 11


def split_fields_col(line: Column | str, sep: str = ";") -> Column:
    """Cut a line at every separator (one character) outside double quotes.

    Quotes pair up from the end of the line, so a stray one is the first.  Quotes stay in
    the values, empty fields are kept at either end, and a blank line gives a single empty field.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(F.instr(line, '"') == 0, F.split(line, _literal(sep), -1)).otherwise(_quoted_fields(line, sep))


def _quoted_fields(line: Column, sep: str) -> Column:
    """Fields of a line with quotes, taken one after the other in a single pass.

    Every field follows a separator, once the line has one in front, and is made of quoted
    stretches and of characters that are neither quotes nor separators.  With an odd
    number of quotes, the first field also holds all up to the first quote.
    """
    cut = _literal(sep)
    stretches = f'(?:[^"{cut}]++|"[^"]*+")*+'
    even = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{cut}({stretches})"), F.lit(1))
    odd = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f'{cut}((?:(?<=\\A{cut})[^"]*+")?+{stretches})'), F.lit(1))
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 0, even).otherwise(odd)


def field(fields: Column | str, position: int) -> Column:
    """Field at a zero-based position, null when the line is shorter."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, position)


def _literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
