"""Formatting preference pairs for training.

A pair is one conversation that was chosen over another. Both begin with the
same turns; these are found as their longest common prefix and rendered once,
as the prompt. What follows in either conversation is its completion, cut into
segments that say whether a model learns from them: it does from the words of
the assistant and the mark that ends its turn, not from other turns and headers.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
TURN_END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many leading turns two conversations share; role and text must be equal, null equals null."""
    pairs = F.arrays_zip(chosen.alias("chosen"), rejected.alias("rejected"))
    same = F.transform(pairs, lambda pair: pair["chosen"].eqNullSafe(pair["rejected"]))
    shorter = F.least(F.size(chosen), F.size(rejected))
    first_other = F.array_position(same, False)
    return F.when(first_other > 0, F.least(first_other - 1, shorter)).otherwise(shorter).cast("int")


def header(turn: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def segments(turns: Column) -> Column:
    """Headers and bodies of turns in order, as ``text`` and ``learned``."""
    return F.flatten(
        F.transform(
            turns,
            lambda turn: F.array(
                F.struct(header(turn).alias("text"), F.lit(False).alias("learned")),
                F.struct(
                    body(turn).alias("text"),
                    F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False)).alias("learned"),
                ),
            ),
        )
    )


def preference_examples(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Training examples from pairs of conversations.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of turns with ``role`` and
    ``text``. Columns of the result: ``id_col``, ``n_common`` (turns in the
    prompt), ``prompt``, and ``chosen`` and ``rejected`` as :func:`segments`. A null
    conversation has no turns. Equal conversations give an empty completion on
    both sides; repeated rows give repeated examples.
    """
    sides = [
        F.coalesce(F.col(name), F.array().cast(pairs.schema[name].dataType)).alias(name) for name in ("chosen", "rejected")
    ]
    rows = pairs.select(id_col, *sides)
    rows = rows.withColumn("n_common", common_turns(F.col("chosen"), F.col("rejected")))
    shared = F.slice("chosen", 1, F.col("n_common"))
    completions = [
        segments(F.slice(name, F.col("n_common") + 1, F.size(name))).alias(name) for name in ("chosen", "rejected")
    ]
    return rows.select(
        id_col,
        "n_common",
        F.array_join(F.transform(shared, lambda turn: F.concat(header(turn), body(turn))), "").alias("prompt"),
        *completions,
    )
