"""Repair of conversations against a plain search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from decklens.llm import jobs, repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, gaps int"


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair, by trying every edit at every turn and at most two insertions before each."""
    best = {"": (0, "")}
    for i in range(len(turns) // 2 + 1):
        for _ in range(2):
            for last, (cost, audit) in list(best.items()):
                for role in repair.NEXT[last].replace("s", ""):
                    best[role] = min(best.get(role, (10**9, "")), (cost + 2, audit + "I"))
        if 2 * i == len(turns):
            return min(best[last] for last in repair.ENDS if last in best)
        (initial, fault), after = turns[2 * i : 2 * i + 2], {}
        for last, (cost, audit) in best.items():
            options = [(last, cost + 3, "D")]
            if fault not in "bd":
                options += [(initial, cost + (fault == "t"), "K")] * (initial in repair.NEXT[last])
                options += [(role, cost + 2 + (fault == "t"), "R") for role in repair.NEXT[last] if role != "s"]
            for role, total, edit in options:
                after[role] = min(after.get(role, (10**9, "")), (total, audit + edit))
        best = after


def test_repairs_are_the_cheapest_ones_in_one_piece_and_in_blocks():
    rng = random.Random(7)
    for n in [*range(8)] * 40 + [60] * 5:
        turns = "".join(rng.choice("suuaa-") + rng.choice("....btd") for _ in range(n))
        (found,) = repair.lightest_repairs(turns).values()
        assert found == cheapest(turns)
        pieces = [turns[at : at + 6] for at in range(0, max(len(turns), 1), 6)]
        for searched in (False, True):
            known = [[{"from": a, "to": b, "cost": c, "audit": e} for a in repair.NEXT for b, (c, e) in repair.lightest_repairs(p, a, False).items()]
                     if searched else None for p in pieces]
            cost, audits = repair.join_repairs(list(zip(pieces, known)))
            assert (cost, "".join(audits)) == found


def test_report_and_digest_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),  # sound
        (2, 0, "user", "So"), (2, 4, "user", "Yes!"), (2, 4, "user", "Yes!"), (2, None, "system", "Be kind."),
        (3, 0, None, "Who?"), (3, 1, "assistant", None), (None, None, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    asked = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in jobs.repaired_chats(spark, asked, turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.\nassistant:Hi.")),
        2: (3, 0, 1, 1, 2, 6, "KKRD", sha("system:Be kind.\nuser:So\nassistant:Yes!")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        None: (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:Alone.")),
        9: (0, 0, 0, 0, 0, 0, "", sha(""))}
    assert jobs.repaired_chats(spark, asked.limit(0), turns.limit(0)).count() == 0


def test_a_conversation_of_many_blocks(spark):
    n = 3 * repair.BLOCK + 5
    turns = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    report, repaired = repair.repair_conversations(spark, turns)
    assert tuple(report.first()) == (1, 0, 0, 0, 0, 0, 2, "K" * n + "I")
    (digest,) = repair.conversation_digests(repaired).collect()
    said = [f"{'user' if i % 2 == 0 else 'assistant'}:Turn {i}." for i in range(n)] + ["assistant:"]
    assert digest.sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()
