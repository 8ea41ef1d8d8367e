"""String column helpers with the storefront's JavaScript semantics.

The storefront trims with JavaScript's `trim` (all Unicode white space), reads
numbers with `parseInt` (leading integer of the text) and searches with
`toLowerCase().includes` (plain substring). Spark's own `trim` keeps tabs and
its casts reject `"12.5x"`, so these are written with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the byte-order mark, as JavaScript's trim removes.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"
_LEADING_INT = r"(?U)^[\s\x{FEFF}]*([+-]?[0-9]+)"


def trim_ws(c: Column | str) -> Column:
    """Text with white space of any kind removed from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


def is_empty(c: Column | str) -> Column:
    """NULL or the empty string (JavaScript falsy text)."""
    c = _col(c)
    return c.isNull() | (c == "")


def empty_to_null(c: Column | str) -> Column:
    """The value, or NULL where it is the empty string."""
    return F.nullif(_col(c), F.lit(""))


def leading_int(c: Column | str) -> Column:
    """The integer at the start of the text, as `parseInt` reads it.

    Leading white space and one sign are allowed and anything after the digits
    is ignored: `" 12.9x"` gives 12, `"abc"` and NULL give NULL.
    """
    digits = F.regexp_extract(_col(c), _LEADING_INT, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def search_term(term: str | None) -> str:
    """A search box value as the pages use it: trimmed and lower-cased."""
    return (term or "").strip().lower()


def contains_any(cols: list[Column | str], term: str | None) -> Column:
    """True when any column, lower-cased, contains the normalised term.

    The term is matched literally (`%` and `_` are ordinary characters); NULL
    fields never match; a blank term matches every row.
    """
    t = search_term(term)
    if t == "":
        return F.lit(True)
    hits = [F.coalesce(F.lower(_col(c)).contains(t), F.lit(False)) for c in cols]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def rupiah(c: Column | str) -> Column:
    """`Rp 25.000`: whole rupiah with a dot between thousands."""
    grouped = F.format_number(_col(c).cast("bigint"), 0)
    return F.concat(F.lit("Rp "), F.translate(grouped, ",", "."))


def padded_code(prefix: str, c: Column | str, width: int = 3) -> Column:
    """Prefix plus the number zero-padded to at least `width` digits, never cut."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(c)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
