"""Table-cleaning operators: pruning, money parsing, suffix filters, null drops.

All of them are narrow transformations (projections and filters), so they
pipeline into the scan without a shuffle and work unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import money


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the table lacks are ignored."""
    return df.drop(*list(names))


def strip_symbols(df: DataFrame, col: str, symbols: Sequence[str] = (money.EURO_SIGN,)) -> DataFrame:
    """Remove every occurrence of each symbol from text column ``col``."""
    return df.withColumn(col, money.strip_symbols(col, symbols))


def filter_suffix(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """Keep rows whose ``col`` ends with ``suffix`` exactly (case-sensitive); nulls fail."""
    return df.filter(F.coalesce(F.col(col).endswith(suffix), F.lit(False)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union of tables with the same column names, duplicates kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def normalize_amounts(
    df: DataFrame,
    col: str,
    suffixes: Mapping[str, int] = money.EURO_SUFFIXES,
    symbols: Sequence[str] = (money.EURO_SIGN,),
    keep_plain: bool = False,
) -> DataFrame:
    """Replace money text ``col`` by its amount (double).

    By default rows whose symbol-free text carries no suffix are dropped
    (nulls included); a text that has a suffix but is not a plain decimal
    stays, with a null amount. With ``keep_plain`` every row is kept and
    unsuffixed plain decimals are read at face value. One filter and one
    projection over a single scan.
    """
    if not keep_plain:
        df = df.filter(money.has_suffix(col, suffixes, symbols))
    return df.withColumn(col, money.parse_amount(col, suffixes, symbols, keep_plain))


def parse_money_columns(
    df: DataFrame,
    cols: Mapping[str, str],
    suffixes: Mapping[str, int] = money.EURO_SUFFIXES,
    symbols: Sequence[str] = (money.EURO_SIGN,),
) -> DataFrame:
    """Add ``out = amount(src)`` for each ``{src: out}``, unsuffixed texts at face value."""
    return df.withColumns(
        {out: money.parse_amount(src, suffixes, symbols, keep_plain=True) for src, out in cols.items()}
    )


def amount_rejects(
    df: DataFrame,
    col: str,
    keep: Sequence[str],
    suffixes: Mapping[str, int] = money.EURO_SUFFIXES,
    symbols: Sequence[str] = (money.EURO_SIGN,),
) -> DataFrame:
    """Rows whose ``col`` yields no amount under the suffix rule, with a ``reason``."""
    reason = money.reject_reason(col, suffixes, symbols)
    return df.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null (or, in float columns, NaN) in any of ``subset`` (default: all).

    Empty strings are values, not nulls, and stay. Written as plain not-null
    conditions (the rows ``dropna`` keeps), which Spark pushes to the parquet
    scan as ``IsNotNull`` filters.
    """
    types = dict(df.dtypes)
    cond = None
    for c in subset or df.columns:
        keep = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            keep = keep & ~F.isnan(F.col(c))
        cond = keep if cond is None else (cond & keep)
    return df if cond is None else df.filter(cond)
