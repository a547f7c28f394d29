"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or user and assistant take turns, the user
first and the assistant last, perhaps after one system turn. Written as the
first letters of the roles that is ``(s?(ua)+)?``, so for every length but one
there is exactly one sound string. Each conversation is aligned with the
strings of all lengths, as in Wagner and Fischer's edit distance. The best cost
so far bounds the band of alignments that are followed, after Ukkonen, and of
the cheapest ones the edits are traced back and compared.

Conversations are read as streams of turns in order. A task holds a letter and
a digest for each turn of one conversation, but never its texts. Thousands of turns in
one conversation take seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faresight.llm.frames import column, cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN_ORDER = ("part", "turn", "role", "text")
BATCH_ROWS = 2000
#: A turn that must go; others are a letter of their role, in upper case if the text is truncated.
LOST = "-"


def sound_roles(length: int) -> str:
    """The role letters of a sound conversation with that many turns."""
    return "s" * (length % 2) + "ua" * (length // 2)


def _align_ends(turns: str) -> list[dict[int, int]]:
    """For each turn, the cost of turning it and all after it into the last letters of a sound string, by their number.

    Sound strings of all lengths end alike, so one table aligns the turns with
    each of them. Ends that begin with the same letter can replace each other:
    one that costs more than the cheapest of them so far is never part of a
    cheapest repair. Only the band of the others is kept.
    """
    table = [{length: INSERT * length for length in range(3)}]
    for turn in reversed(turns):
        row: dict[int, int] = {}

        def offer(length: int, cost: int, row=row) -> None:
            row[length] = min(cost, row.get(length, cost))

        for length, cost in table[-1].items():
            offer(length, cost + DELETE)
            if turn != LOST:
                offer(length + 1, cost + TRUNCATED * turn.isupper() + REROLE * (turn.lower() != _letter(length + 1)))
        for _ in range(2):
            for length, cost in list(row.items()):
                offer(length + 1, cost + INSERT)
        least: dict[str, int] = {}
        for length, cost in row.items():
            least[_letter(length)] = min(cost, least.get(_letter(length), cost))
        table.append({length: cost for length, cost in row.items() if cost == least[_letter(length)]})
    return table[::-1]


def _letter(length: int) -> str:
    """The letter that the last ``length`` letters of a long sound string begin with."""
    return "ua"[length % 2] if length else ""


def _first_edits(turns: str, table: list[dict[int, int]], i: int, length: int) -> str:
    """Of the cheapest edits of turn i and all after it, to an end of that length, the first in alphabetical order."""
    edits = []
    while i < len(turns) or length:
        cost = table[i][length]
        if i < len(turns) and table[i + 1].get(length) == cost - DELETE:
            edit = "D"
        elif table[i].get(length - 1) == cost - INSERT:
            edit = "I"
        else:
            edit = "K" if turns[i].lower() == _letter(length) else "R"
        edits.append(edit)
        i, length = i + (edit != "I"), length - (edit != "D")
    return "".join(edits)


@lru_cache(1 << 14)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several the first in alphabetical order.

    ``turns`` has a letter for each turn: LOST if it must be deleted, else the
    first letter of its role, in upper case if its text is truncated. Edits are
    K(eep), R(erole), D(elete) and I(nsert).
    """
    table = _align_ends(turns)
    found = [(cost, 0, length) for length, cost in table[0].items() if length % 2 == 0]
    # An odd length takes a system turn in front, so whatever comes before that turn goes.
    for i, turn in enumerate(turns):
        if turn in "sS":
            front = DELETE * i + TRUNCATED * turn.isupper()
            found += [(front + cost, i + 1, length) for length, cost in table[i + 1].items() if length and length % 2 == 0]
    least = min(found)[0]
    fronts = {i: "D" * (i - 1) + "K" * (i > 0) for cost, i, _ in found if cost == least}
    return least, min(fronts[i] + _first_edits(turns, table, i, length) for cost, i, length in found if cost == least)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _map_rows(ordered: DataFrame, each_conversation, fields: str) -> DataFrame:
    """The rows that ``each_conversation`` makes of each one's ordered rows, with its key before the ``fields``."""
    schema = StructType([ordered.schema[0], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ((key, *row) for key, rows in groupby(_rows(found), itemgetter(0)) for row in each_conversation(row[1:] for row in rows))
        while held := list(islice(made, BATCH_ROWS)):
            yield pa.record_batch([pa.array(c, type=f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)

    return ordered.mapInArrow(batches, schema)


def _judge(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The REPORT of one conversation from its (part, turn, role, text) in order; part 0 only names it."""
    letters, initials, seen = [], [], set()
    blank = duplicate = truncated = distinct = 0
    first = last = None
    for part, turn, role, text in turns:
        if part == 0:
            continue
        if turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        initial, said = role[:1], text.rstrip(SPACES)
        digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        letter = initial if initial in ("s", "u", "a") else "x"
        if not said:
            blank, letter = blank + 1, LOST
        elif digest in seen:
            duplicate, letter = duplicate + 1, LOST
        elif said[-1] not in ".!?":
            truncated, letter = truncated + 1, letter.upper()
        seen.add(digest)
        initials.append(initial)
        letters.append(letter)
    gaps = 0 if first is None else last - first + 1 - distinct
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    yield (gaps, blank, duplicate, truncated, illegal, *cheapest_repair("".join(letters)))


def _repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(place, role, text) of one repaired conversation; its audit comes first, as the text of part 0."""
    audit = next(turns)[-1]
    expected = sound_roles(len(audit) - audit.count("D"))
    place = 0
    for edit in audit:
        _, _, role, text = (None, None, "", "") if edit == "I" else next(turns)
        if edit != "D":
            yield place, role if edit == "K" else ROLES[expected[place]], text
            place += 1


def _in_order(turns: DataFrame, key: str, first: DataFrame) -> DataFrame:
    """The turns of each conversation one after another, behind its row of ``first`` (key, text)."""
    named = first.select(column(first, key), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), "text")
    said = turns.select(
        column(turns, key),
        F.lit(1).alias("part"),
        column(turns, "turn").cast("long").alias("turn"),
        *(F.coalesce(column(turns, c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    rows = named.union(said)
    return rows.repartition(column(rows, key)).sortWithinPartitions(column(rows, key), *TURN_ORDER)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    ``turns`` has the key, ``turn``, ``role`` and ``text``. Turns are taken in
    the order of their number, null first, and where it is equal by role and
    text. A null role or text is empty. ``conversations`` may name further
    conversations, which have no turns and need no edit.

    - ``gaps``: numbers missing between the least and the greatest turn number
    - ``blank``, ``duplicate`` (role and text seen before), ``truncated`` (no
      final ``.``, ``!`` or ``?``): turns by their first fault
    - ``illegal``: neighbours whose roles may not follow each other
    - ``cost`` and ``audit``: the edits K(eep), R(erole), D(elete) and I(nsert).
      Blank and duplicate turns are always deleted.
    """
    ids = turns.select(column(turns, key))
    if conversations is not None:
        ids = ids.union(conversations.select(column(conversations, key)))
    ordered = _in_order(turns, key, ids.distinct().withColumn("text", F.lit("")))
    return _map_rows(ordered, _judge, REPORT)


def repair_turns(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired conversations (key, place, role, text), with places from 0; ``audits`` are those of the same turns.

    Inserted turns have an empty text. The turns of a conversation come one
    after another in one partition.
    """
    ordered = _in_order(turns, key, audits.select(column(audits, key), F.col("audit").alias("text")))
    return _map_rows(ordered, _repaired, "place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(key, repaired_sha256) of the lines ``role:text`` of each conversation, read in the order of ``repair_turns``."""

    def digest(turns: Iterator[tuple]) -> Iterator[tuple]:
        found = sha256()
        for place, role, text in turns:
            found.update(("\n" * (place > 0) + role + ":" + text).encode())
        yield (found.hexdigest(),)

    return _map_rows(repaired, digest, "repaired_sha256 string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """The audits of all conversations with ``repaired_sha256``, the digest of each one's repaired turns."""
    audits = cut_lineage(audit_conversations(turns, conversations, key))
    digests = conversation_digests(repair_turns(turns, audits, key)).withColumnRenamed(key, "digested")
    same = column(audits, key).eqNullSafe(F.col("digested"))
    empty = F.lit(sha256().hexdigest())
    return audits.join(digests, same, "left").drop("digested").withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
