"""Parsing abbreviated money texts such as ``€110.5M`` or ``€565K``.

The rule, applied to one text:

1. remove every currency symbol wherever it occurs;
2. if the text then ends with a suffix letter (upper case, as its very last
   character), remove every copy of that letter; the amount counts in the
   suffix's power of ten;
3. the rest must be a plain decimal (optional ``-``, digits, optional ``.``
   and digits). Digits and power are read together, as ``8.1E6``, so the
   result is the double nearest to the exact amount, however many digits it
   has. Anything else gives null.

Texts without a suffix are either rejected (the default, which drops them)
or read at face value (``keep_plain``). Everything is a native expression,
so the parse runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency symbols removed before parsing.
EURO_SIGN = "€"
# Amount suffixes and their powers of ten, tested in this order.
EURO_SUFFIXES: dict[str, int] = {"M": 6, "K": 3}

PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(c: str | Column, symbols: Sequence[str] = (EURO_SIGN,)) -> Column:
    """``c`` with every occurrence of each symbol removed; null stays null."""
    out = _col(c)
    for sym in symbols:
        out = F.replace(out, F.lit(sym), F.lit(""))
    return out


def plain_decimal(text: Column, power: int = 0) -> Column:
    """The double nearest to a plain decimal text times ten to the ``power``; else null.

    Only text that matches the plain-decimal pattern ever reaches the cast
    (anything else becomes null first). A cast that fails is costly, and
    common-subexpression elimination may evaluate the cast outside a
    conditional, so the guard sits on its input rather than around it.
    """
    plain = F.when(text.rlike(PLAIN_DECIMAL), text)
    # Adding zero turns -0 into 0.
    return F.concat(plain, F.lit(f"E{power}")).try_cast("double") + F.lit(0.0)


def suffix_of(stripped: Column, suffixes: Mapping[str, int] = EURO_SUFFIXES) -> Column:
    """The suffix letter ``stripped`` ends with, or null."""
    out = None
    for sfx in suffixes:
        cond = stripped.endswith(sfx)
        out = F.when(cond, F.lit(sfx)) if out is None else out.when(cond, F.lit(sfx))
    return out


def parse_amount(
    c: str | Column,
    suffixes: Mapping[str, int] = EURO_SUFFIXES,
    symbols: Sequence[str] = (EURO_SIGN,),
    keep_plain: bool = False,
) -> Column:
    """Euros (double) of a money text, or null when it has no number.

    Without ``keep_plain`` a text with no suffix gives null as well; use
    :func:`has_suffix` to tell those rows apart.
    """
    stripped = strip_symbols(c, symbols)
    out = None
    for sfx, power in suffixes.items():
        cond = stripped.endswith(sfx)
        val = plain_decimal(F.replace(stripped, F.lit(sfx), F.lit("")), power)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    if keep_plain:
        plain = plain_decimal(stripped)
        out = plain if out is None else out.otherwise(plain)
    return out


def has_suffix(
    c: str | Column,
    suffixes: Mapping[str, int] = EURO_SUFFIXES,
    symbols: Sequence[str] = (EURO_SIGN,),
) -> Column:
    """True when the symbol-free text ends with one of the suffixes; null text is false."""
    stripped = strip_symbols(c, symbols)
    cond = None
    for sfx in suffixes:
        e = stripped.endswith(sfx)
        cond = e if cond is None else (cond | e)
    return F.coalesce(cond, F.lit(False))


def has_amount(
    c: str | Column,
    suffixes: Mapping[str, int] = EURO_SUFFIXES,
    symbols: Sequence[str] = (EURO_SIGN,),
) -> Column:
    """True exactly when :func:`parse_amount` (suffix rule) gives a number.

    Pattern checks only, no decimal cast: a cheaper filter for the rows whose
    amount is then parsed once.
    """
    stripped = strip_symbols(c, symbols)
    cond = None
    for sfx in suffixes:
        ok = stripped.endswith(sfx) & F.replace(stripped, F.lit(sfx), F.lit("")).rlike(PLAIN_DECIMAL)
        cond = ok if cond is None else (cond | ok)
    return F.coalesce(cond, F.lit(False))


def reject_reason(
    c: str | Column,
    suffixes: Mapping[str, int] = EURO_SUFFIXES,
    symbols: Sequence[str] = (EURO_SIGN,),
) -> Column:
    """Why a text gives no amount under the suffix rule: ``missing``,
    ``no_suffix`` or ``unparsable``; null when it parses."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(~has_suffix(col, suffixes, symbols), F.lit("no_suffix"))
        .when(parse_amount(col, suffixes, symbols).isNull(), F.lit("unparsable"))
    )
