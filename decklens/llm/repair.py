"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or one optional system turn and then pairs of a user's and an
assistant's turn. Turns can be kept, given another role or deleted, and empty ones inserted;
each edit has a cost. The cheapest way is found by Knuth's generalisation of shortest paths to
weighted deductions. An item says that so many turns are read and what role was written last;
each edit deduces an item from another one. An agenda yields items in the order of (cost,
audit), where the audit lists the edits by their initials. No edit makes this pair smaller, so
an item is final when it comes first, and the search ends with the first sound end. Two
derivations of an item with equal costs have read the same turns, so neither audit is the
beginning of the other, and what follows never turns their order around.

A long conversation is cut into blocks of ``BLOCK`` turns. Blocks are searched where they lie,
from each role that may have been written before, and then only joined up. All this is done on
two letters a turn; the texts stay out of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.sources.sinks import materialize

#: What may follow a role, by their initials; nothing is written at the start. A conversation may end after the ENDS.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Cost of each edit but Keep, which is free, and of a truncated turn that stays.
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Faults of a turn: without a word, said before, not ended; ``.`` for none.
BLANK, REPEATED, CUT = "b", "d", "t"
BLOCK = 1024
#: Order of a turn among those inserted before it (from 0 on) and after it, at the same place.
TURN_SLOT = 4 * BLOCK
SPACES = " \t\n\x0b\x0c\r"

_PIECE = "first long, turns string"
_EDITED = "array<struct<first:long,edits:string,inserted:array<struct<place:long,slot:int,role:string>>>>"


def lightest_repairs(turns: str, last: str = "", whole: bool = True) -> dict[str, tuple[int, str]]:
    """Cost and audit of the cheapest repair by the role written last; ``last`` is the one before the first turn.

    ``turns`` holds two letters for each turn: the initial of its role, and its fault. With ``whole``, the search ends
    at the first sound end; otherwise all ends are found.
    """
    agenda, final, ends = [(0, "", 0, last)], set(), {}
    while agenda:
        cost, audit, read, last = heappop(agenda)
        if (read, last) in final:
            continue
        final.add((read, last))
        if 2 * read == len(turns):
            ends[last] = (cost, audit)
            if whole and last in ENDS:
                return {last: ends[last]}
        for role in NEXT[last].replace("s", ""):
            heappush(agenda, (cost + INSERT, audit + "I", read, role))
        if 2 * read < len(turns):
            initial, fault = turns[2 * read : 2 * read + 2]
            heappush(agenda, (cost + DELETE, audit + "D", read + 1, last))
            if fault not in (BLANK, REPEATED):
                cost += TRUNCATED * (fault == CUT)
                if initial in NEXT[last]:
                    heappush(agenda, (cost, audit + "K", read + 1, initial))
                for role in NEXT[last].replace("s", ""):
                    heappush(agenda, (cost + REROLE, audit + "R", read + 1, role))
    return ends


def join_repairs(blocks: list[tuple[str, list[dict] | None]]) -> tuple[int, list[str]]:
    """Cost and audits, by block, of the cheapest repair of a conversation.

    Each block has its turns and, where it was searched before, its cheapest repairs ``from, to, cost, audit``.
    """
    best: dict[str, tuple[int, str, list[str]]] = {"": (0, "", [])}
    for i, (turns, known) in enumerate(blocks):
        found: dict[str, tuple[int, str, list[str]]] = {}
        for before, (cost, audit, audits) in best.items():
            if known:
                ends = {k["to"]: (k["cost"], k["audit"]) for k in known if k["from"] == before}
            else:
                ends = lightest_repairs(turns, before, whole=i == len(blocks) - 1)
            for last, (more, letters) in ends.items():
                if last not in found or (cost + more, audit + letters) < found[last][:2]:
                    found[last] = (cost + more, audit + letters, [*audits, letters])
        best = found
    cost, _, audits = min(best[last] for last in ENDS if last in best)
    return cost, audits


def edited_roles(turns: str, audit: str, last: str) -> tuple[str, list[tuple[int, str]], str]:
    """What an audit does: a letter for each turn (``K``, ``D`` or its new role), inserted roles with the number of turns before them, and the last role."""
    edits, inserted = "", []
    for edit in audit:
        if edit == "D":
            edits += "D"
            continue
        new = turns[2 * len(edits)] if edit == "K" else NEXT[last].replace("s", "")
        if edit == "I":
            inserted.append((len(edits), ROLES[new]))
        else:
            edits += "K" if edit == "K" else new
        last = new
    return edits, inserted, last


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the cheapest repairs from every role to blocks that lie within one conversation; the others are quickly searched later."""
    kind = pa.list_(pa.struct([("from", pa.string()), ("to", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        known = [[{"from": a, "to": b, "cost": cost, "audit": audit} for a in NEXT for b, (cost, audit) in lightest_repairs(turns, a, False).items()]
                 if len(turns) == 2 * BLOCK else None for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(known, kind)], [*batch.schema.names, "known"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
                        ("cost", pa.int64()), ("audit", pa.string()), ("edited", pa.list_(pa.struct([
                            ("first", pa.int64()), ("edits", pa.string()), ("inserted", pa.list_(pa.struct([("place", pa.int64()), ("slot", pa.int32()), ("role", pa.string())])))])))])
    for batch in batches:
        rows = []
        for conv_id, blocks in zip(batch["conv_id"].to_pylist(), batch["blocks"].to_pylist()):
            turns = "".join(b["turns"] for b in blocks)
            initials, faults = turns[::2], turns[1::2]
            cost, audits = join_repairs([(b["turns"], b["known"]) for b in blocks])
            edited, last = [], ""
            for block, audit in zip(blocks, audits):
                edits, inserted, last = edited_roles(block["turns"], audit, last)
                n = len(edits)
                places = [{"place": block["first"] + min(at, n - 1), "slot": slot + (at == n) * (TURN_SLOT + 1), "role": role}
                          for slot, (at, role) in enumerate(inserted)]
                edited.append({"first": block["first"], "edits": edits, "inserted": places})
            rows.append({
                "conv_id": conv_id, "blank": faults.count(BLANK), "duplicate": faults.count(REPEATED), "truncated": faults.count(CUT),
                "illegal": sum(b not in NEXT.get(a, "") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": "".join(audits), "edited": edited})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _ended(text: Column) -> tuple[Column, Column]:
    """Whether a text has no word, and whether its last character that is no space ends a sentence."""
    trimmed = F.rtrim(text, F.lit(SPACES))
    return trimmed == "", F.right(trimmed, F.lit(1)).isin(".", "!", "?")


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)`` for ``turns(conv_id, turn, role, text)``.

    ``report`` has one row per conversation: ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, ``illegal`` neighbours of roles, and the ``cost`` and
    ``audit`` of the repair. Among equally cheap repairs, the one with the first audit in the alphabet is made.
    ``repaired`` holds the turns after it: ``conv_id, place, slot, role, text``, in the order of place and slot.

    Turns are read by number, nulls first and then in a fixed order, so repeated rows follow each other. A null role or
    text is one space, rows without ``conv_id`` are one conversation, and an empty table gives empty results.
    """
    told = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    told = told.withColumn("said", F.md5(F.to_json(F.struct("conv_id", "role", "text"))))
    order = ["conv_id", F.asc_nulls_first("turn"), "said"]
    told = told.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    told = materialize(spark, told, "turns-in-order")

    repeated = told.groupBy("said").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n")
    blank, ended = _ended(F.col("text"))
    marked = told.select("conv_id", "place", "said", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"), ended.alias("ended"))
    marked = marked.join(repeated, "said", "left").withColumn("letters", F.concat(
        F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"),
        F.when(F.col("blank"), BLANK).when(F.col("place") > F.col("first_place"), REPEATED).when(~F.col("ended"), CUT).otherwise(".")))
    blocks = marked.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", "letters"))).alias("turns"))  # BLOCK turns at most
    blocks = blocks.select("conv_id", "first", F.array_join("turns.letters", "").alias("turns"))
    known = "array<struct<from:string,to:string,cost:long,audit:string>>"
    blocks = blocks.mapInArrow(_search_blocks, f"conv_id long, {_PIECE}, known {known}")
    gathered = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "turns", "known"))).alias("blocks"))
    report = materialize(spark, gathered.mapInArrow(
        _join_blocks, f"conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edited {_EDITED}"), "repairs")

    edited = report.select("conv_id", F.explode("edited").alias("e")).select("conv_id", "e.*")
    block = lambda place: F.floor(F.col(place) / BLOCK)
    kept = told.alias("t").join(edited.alias("e"), F.col("t.conv_id").eqNullSafe(F.col("e.conv_id")) & (block("t.place") == block("e.first")))
    edit = F.substring("e.edits", (F.col("t.place") - F.col("e.first") + 1).cast("int"), F.lit(1))
    kept = kept.withColumn("edit", edit).where("edit <> 'D'").select(
        "t.conv_id", "t.place", F.lit(TURN_SLOT).alias("slot"), F.when(F.col("edit") == "K", F.col("t.role")).otherwise(
            F.when(F.col("edit") == "u", ROLES["u"]).otherwise(ROLES["a"])).alias("role"), "t.text")
    inserted = edited.select("conv_id", F.explode("inserted").alias("i")).select("conv_id", "i.place", "i.slot", "i.role", F.lit("").alias("text"))
    numbers = told.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = report.drop("edited").join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), kept.union(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` of a conversation's turns, one a line; texts are read one after the other, never gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv_id != current:
                    if state is not None:
                        yield row()
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state is not None:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "slot")
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
