"""Schemas of the raw records, the canonical deck table and the five stored tables.

Raw inputs are always read with an explicit schema: a page whose objects all
carry a JSON null for a field would otherwise infer a different type per batch.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# One board line: ``n`` copies of card ``name``.
BOARD_LINE = StructType([StructField("n", IntegerType()), StructField("name", StringType())])
BOARD = ArrayType(BOARD_LINE)

# The raw deck fields the jobs use, with the types of the landed record table.
RAW_DECK_FIELDS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("person", StringType()),
        StructField("personId", LongType()),
        StructField("seasonId", LongType()),
        StructField("competitionId", LongType()),
        StructField("sourceName", StringType()),
        StructField("archetypeId", LongType()),
        StructField("archetypeName", StringType()),
        StructField("createdDate", LongType()),
        StructField("updatedDate", LongType()),
        StructField("wins", IntegerType()),
        StructField("losses", IntegerType()),
        StructField("draws", IntegerType()),
        StructField("finish", IntegerType()),
        StructField("retired", IntegerType()),
        StructField("omw", StringType()),
        StructField("url", StringType()),
        StructField("colors", ArrayType(StringType())),
        StructField("maindeck", BOARD),
        StructField("sideboard", BOARD),
    ]
)
RAW_DECK_COLUMNS = [f.name for f in RAW_DECK_FIELDS.fields]

# The closed domain of deck sources; anything else is normalised to null.
SOURCES = ("League", "Gatherling")
# The synthetic source under which reports count every deck.
BOTH = "Both"
# Colour letters in their canonical order.
COLORS = ("W", "U", "B", "R", "G", "C")

# The canonical deck table, in column order.
CANONICAL = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("maindeck", BOARD),
        StructField("sideboard", BOARD),
        *[StructField(f"colorHas{c}", BooleanType()) for c in COLORS],
        StructField("createdDatetime", TimestampNTZType()),
        StructField("updatedDatetime", TimestampNTZType()),
        StructField("person", StringType()),
        StructField("personId", LongType()),
        StructField("seasonId", LongType()),
        StructField("sourceName", StringType()),
        StructField("url", StringType()),
        StructField("archetypeId", LongType()),
        StructField("archetypeName", StringType()),
        StructField("competitionId", LongType()),
        StructField("finish", IntegerType()),
        StructField("retired", BooleanType()),
        StructField("wins", IntegerType()),
        StructField("losses", IntegerType()),
        StructField("draws", IntegerType()),
        StructField("matches", IntegerType()),
        StructField("omwPercent", IntegerType()),
    ]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL.fields]

# The stored flat ``decks`` table: the canonical columns minus boards, person
# and archetype name (those live in the board tables and the two dimensions).
FLAT_DECK_COLUMNS = [
    c for c in CANONICAL_COLUMNS if c not in ("maindeck", "sideboard", "person", "archetypeName")
]

# Board names as stored: the canonical column, the stored table and the short tag.
BOARDS = {"maindeck": ("maindecks", "main"), "sideboard": ("sideboards", "side")}

# Standard report group key: season, source and archetype (id and name).
GROUP = ["seasonId", "sourceName", "archetypeId", "archetypeName"]

# Names of the five stored tables, in the order a load publishes them
# (``decks`` last, so a failed load is repaired by rerunning it).
STORED_TABLES = ("people", "archetypes", "maindecks", "sideboards", "decks")
