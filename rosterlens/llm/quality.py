"""Quality rules whose thresholds follow the corpus.

Fixed cut-offs for signs, capitals and the like suit one language or source
and misjudge the next. Here each language and source gets thresholds from its
own distribution: mergeable quantile sketches are built where the rows lie and
merged for each group, and a document is rejected when a signal lies far above
the middle half of its group. A group too small to tell takes the merged
sketch of its language, or of the corpus. A second, joined pass filters.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import written
from rosterlens.operators.lookup import bounded_broadcast

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
# Signals, each per 1000 words or characters, with the least spread assumed of a group,
# so that a few signs are no offence where most documents have none.
SIGNALS = {"symbols": 20.0, "capitals": 15.0}
# Distance from the middle half, in spreads, at which a document is rejected.
FAR = 6
GROUP_DOCUMENTS = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has more than once.

    Windows are sorted by hash and position, so equal ones are neighbours;
    their words are then compared.
    """

    def recurring(words: Column, windows: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            equal = [F.get(words, one["at"] + i) == F.get(words, other["at"] + i) for i in range(3)]
            return F.coalesce((one["hash"] == other["hash"]) & equal[0] & equal[1] & equal[2], F.lit(False))

        return F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda x, i: F.struct(
            F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
        ),
    )
    starts = let(F.sort_array(windows), lambda windows: F.transform(recurring(words, windows), lambda x: x["at"]))
    return let(F.sort_array(starts), covered).cast("long")


def counts_of(text: Column) -> Column:
    """A struct of what the rules count in a text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``."""

    def lines(text: Column) -> Column:
        filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))

    return F.struct(
        let(
            words_of(text),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words")
            ),
        ).alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines(text).cast("long").alias("n_dup_lines"),
    )


def signals_of(text: Column, n_words: Column) -> list[Column]:
    """The values of :data:`SIGNALS` for a text."""
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))
    return [
        (1000 * symbols / F.greatest(n_words, F.lit(1))).alias("symbols"),
        (1000 * capitals / F.greatest(F.length(text), F.lit(1))).alias("capitals"),
    ]


def thresholds(docs: DataFrame) -> DataFrame:
    """The largest accepted value of each signal, for every ``lang`` and ``source`` of ``docs``.

    Documents of fewer than :data:`MIN_WORDS` words are not counted.
    """
    n_words = F.size(words_of(F.col("text")))
    rows = docs.select("lang", "source", "text", n_words.alias("n_words")).filter(F.col("n_words") >= MIN_WORDS)
    rows = rows.select("lang", "source", *signals_of(F.col("text"), F.col("n_words")))
    sketched = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in SIGNALS]
    )
    # A handful of rows from here on: one per language and source.
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SIGNALS]]
    levels = sketched.groupingSets([["lang", "source"], ["lang"], []], "lang", "source").agg(
        *merged, F.grouping_id().alias("level")
    )
    fences = [
        (F.kll_sketch_get_quantile_double(name, F.lit(0.75))
        + FAR * F.greatest(
            F.kll_sketch_get_quantile_double(name, F.lit(0.75)) - F.kll_sketch_get_quantile_double(name, F.lit(0.25)),
            F.lit(spread),
        )).alias(name)
        for name, spread in SIGNALS.items()
    ]
    return levels.select("lang", "source", "level", "n", *fences)


def judged(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), the counts of :func:`counts_of`, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words and for those with
    more than half of their words in repeated windows; they are rejected, and
    so is a document with a signal above the threshold of its group. Null
    languages and sources are groups like any other, a null text has no words,
    and repeated rows are judged alike.
    """
    named = docs.select(
        F.struct("*").alias("row"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    limits = written(thresholds(named), "thresholds")
    whole = limits.filter("level = 3").select(*[F.col(name).alias(f"{name}_whole") for name in SIGNALS])
    by_lang = limits.filter((F.col("level") == 1) & (F.col("n") >= GROUP_DOCUMENTS)).select(
        F.struct(F.col("lang")).alias("of_lang"), *[F.col(name).alias(f"{name}_lang") for name in SIGNALS]
    )
    by_source = limits.filter((F.col("level") == 0) & (F.col("n") >= GROUP_DOCUMENTS)).select(
        F.struct("lang", "source").alias("of_source"), *[F.col(name).alias(f"{name}_source") for name in SIGNALS]
    )
    counted = named.withColumn("counts", counts_of(F.col("text")))
    signals = F.struct(*signals_of(F.col("text"), F.col("counts.words.n_words")))
    counted = counted.select(
        "row", "counts", signals.alias("signals"), F.struct(F.col("lang")).alias("lang"), F.struct("lang", "source").alias("source")
    )
    compared = (
        counted.join(bounded_broadcast(by_source), F.col("source") == F.col("of_source"), "left")
        .join(bounded_broadcast(by_lang), F.col("lang") == F.col("of_lang"), "left")
        .join(F.broadcast(whole), F.lit(True), "left")
    )
    words = F.col("counts.words.n_words")
    above = F.lit(False)
    for name in SIGNALS:
        limit = F.coalesce(f"{name}_source", f"{name}_lang", f"{name}_whole", F.lit(float("inf")))
        above = above | (F.col(f"signals.{name}") > limit)
    failed = (words < MIN_WORDS) | (100 * F.col("counts.words.n_repeat_words") > 50 * words)
    return compared.select(
        "row",
        words.alias("n_words"),
        F.col("counts.word_chars").alias("word_chars"),
        F.col("counts.n_symbols").alias("n_symbols"),
        F.col("counts.n_dup_lines").alias("n_dup_lines"),
        F.col("counts.words.n_repeat_words").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~above).alias("kept"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    return judged(docs).filter("kept").select("row.*")
