"""Repairs against a search through all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

from faresight.llm.conversation_repair import audit_conversations, cheapest_repair, repair_conversations, repair_turns

SOUND = re.compile("(s?(ua)+)?")
LETTERS = "suax-SUAX"


def searched(turns):
    """The cheapest audit by a best-first search over all edits; letters are those of cheapest_repair."""
    waiting, most = [(0, "", 0, "")], 2 * len(turns) + 2
    while waiting:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if i < len(turns):
            heapq.heappush(waiting, (cost + 4, edits + "D", i + 1, roles))
            if turns[i] != "-":
                extra = 3 * turns[i].isupper()
                heapq.heappush(waiting, (cost + extra, edits + "K", i + 1, roles + turns[i].lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", i + 1, roles + role))
        if len(roles) < most:
            for role in "ua":
                heapq.heappush(waiting, (cost + 3, edits + "I", i, roles + role))


def test_edits_are_the_cheapest_and_first_in_alphabetical_order():
    draw = random.Random(4)
    cases = ["", *LETTERS, *("".join(draw.choices(LETTERS, k=draw.randrange(2, 6))) for _ in range(150))]
    assert [cheapest_repair(x) for x in cases] == [searched(x) for x in cases]


def test_a_long_conversation_keeps_its_sound_turns():
    assert cheapest_repair("s" + "ua" * 300 + "a" + "ua" * 300) == (3, "K" * 601 + "I" + "K" * 601)


def test_faults_edits_and_repaired_turns(spark):
    # Made-up chat turns: a lost answer, an empty turn, a repeated one and one cut off.
    rows = [
        (1, 0, "user", "Hi."), (1, 2, "user", "Where?"), (1, 3, "assistant", " \n"), (1, 4, "assistant", "Here."), (1, 4, "assistant", "Here."),
        (2, None, "user", "One!"), (2, 1, "assistant", "Two"), (None, 5, None, "Who?"), (4, 1, "user", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumnRenamed("turn", "Turn")
    named = spark.createDataFrame([(1,), (3,)], "conv_id long")
    audits = audit_conversations(turns, named)
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {
        1: (1, 1, 1, 0, 3, 11, "KIKDKD"),
        2: (0, 0, 0, 1, 0, 3, "KK"),
        None: (0, 0, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 0, 0, ""),
        4: (0, 1, 0, 0, 0, 4, "D"),
    }
    repaired = [tuple(r)[1:] for r in repair_turns(turns, audits).where("conv_id = 1").collect()]
    assert repaired == [(0, "user", "Hi."), (1, "assistant", ""), (2, "user", "Where?"), (3, "assistant", "Here.")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_conversations(turns, named).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:\nuser:Where?\nassistant:Here.").hexdigest()
    assert digests[3] == digests[4] == hashlib.sha256().hexdigest()


def test_an_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
