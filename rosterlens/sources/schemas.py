"""Declared schemas of the roster tables.

Reading with a declared schema skips inference, pins the types that every
operator relies on, and lets a file stream start before any file exists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Per-position rating columns of the raw roster, in stored order.
RATING_COLUMNS = [
    "ls", "st", "rs", "lw", "lf", "cf", "rf", "rw", "lam", "cam", "ram", "lm", "lcm",
    "cm", "rcm", "rm", "lwb", "ldm", "cdm", "rdm", "rwb", "lb", "lcb", "cb", "rcb", "rb",
]

# Skill columns of the raw roster, in stored order.
SKILL_COLUMNS = [
    "crossing", "finishing", "heading_accuracy", "short_passing", "volleys",
    "dribbling", "curve", "fk_accuracy", "long_passing", "ball_control",
    "acceleration", "sprint_speed", "agility", "reactions", "balance",
    "shot_power", "jumping", "stamina", "strength", "long_shots", "aggression",
    "interceptions", "positioning", "vision", "penalties", "composure", "marking",
    "standing_tackle", "sliding_tackle", "gk_diving", "gk_handling", "gk_kicking",
    "gk_positioning", "gk_reflexes",
]

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()

PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("row_index", _L),
        T.StructField("player_id", _L),
        T.StructField("name", _S),
        T.StructField("age", _I),
        T.StructField("photo", _S),
        T.StructField("nationality", _S),
        T.StructField("flag", _S),
        T.StructField("overall", _I),
        T.StructField("potential", _I),
        T.StructField("club", _S),
        T.StructField("club_logo", _S),
        T.StructField("value", _S),
        T.StructField("wage", _S),
        T.StructField("special", _I),
        T.StructField("preferred_foot", _S),
        T.StructField("international_reputation", _I),
        T.StructField("weak_foot", _I),
        T.StructField("skill_moves", _I),
        T.StructField("work_rate", _S),
        T.StructField("body_type", _S),
        T.StructField("real_face", _S),
        T.StructField("position", _S),
        T.StructField("jersey_number", _I),
        T.StructField("joined", _S),
        T.StructField("loaned_from", _S),
        T.StructField("contract_valid_until", _S),
        T.StructField("height", _S),
        T.StructField("weight", _S),
    ]
    + [T.StructField(c, _S) for c in RATING_COLUMNS]
    + [T.StructField(c, _I) for c in SKILL_COLUMNS]
    + [T.StructField("release_clause", _S)]
)

PLAYERS_COLUMNS = PLAYERS_SCHEMA.fieldNames()

ROSTER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", _L),
        T.StructField("player_id", _L),
        T.StructField("scraped_at", _TS),
        T.StructField("received_at", _TS),
        T.StructField("age", _I),
        T.StructField("overall", _I),
        T.StructField("potential", _I),
        T.StructField("value", _S),
        T.StructField("wage", _S),
        T.StructField("release_clause", _S),
        T.StructField("club", _S),
        T.StructField("position", _S),
    ]
)

ROSTER_UPDATES_COLUMNS = ROSTER_UPDATES_SCHEMA.fieldNames()

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("position", _S),
        T.StructField("line", _S),
        T.StructField("side", _S),
        T.StructField("label", _S),
    ]
)
