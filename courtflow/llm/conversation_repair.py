"""Repair of the turn structure of conversations at the least cost, with an audit of every edit.

A well-formed conversation has at most one opening system turn and then user and
assistant in turn, ending with the assistant: ``(s?(ua)+)?`` in role initials. Turns may
be kept, given the other role, deleted, or added empty. Blank and repeated turns must
go; a truncated turn may stay at a price.

The turns are aligned with the grammar's string of every feasible length by
Wagner-Fischer edit distance. All these strings end alike, so one table, filled from the
end, holds the distances to all of them. A quick repair gives a first cost, and cells
that no cheaper repair can pass are left out (Ukkonen's bands). Of the cheapest repairs,
the one whose audit is least in ASCII counts: D(elete), I(nsert), K(eep), R(erole).
Long conversations are aligned in pieces, each from every role to every other, and the
pieces joined where the roles fit, which gives the same repair.

Spark finds the faults and brings each conversation to one letter per turn, so only
letters are gathered. The repaired texts are then hashed as a sorted stream.

Defined results: a NULL role or text counts as one space, so a NULL text is blank. Turns
without a number come first. Rows of the same number stand by role and text digest, so
repeated rows are neighbours. A conversation without rows has an empty audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
PIECE = 1024
NEVER = 1 << 28
# One letter per turn: A-D user, E-H assistant, I-L system, M-P others, each sound, truncated, duplicate, blank.
INITIALS = "uas?"
SOUND, CUT, REPEATED, BLANK = range(4)
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}

Repair = tuple[int, str]


def read_letters(letters: str) -> tuple[list[str], list[int]]:
    """Role initial and fault of every turn."""
    codes = [ord(letter) - 65 for letter in letters]
    return [INITIALS[code // 4] for code in codes], [code % 4 for code in codes]


class Alignment:
    """Distances from the turns' endings to alternating strings of any length with a given last role."""

    def __init__(self, roles: list[str], faults: list[int], last: str, incumbent: int):
        self.roles, self.faults, self.last, self.size = roles, faults, last, len(roles)
        # A cheaper repair deletes and inserts no more turns than its cost pays for.
        self.low = min(incumbent // DELETE, self.size) + 1
        offsets = np.arange(-self.low, incumbent // INSERT + 2)
        fees = INSERT * offsets
        lengths = offsets
        row = np.where(lengths >= 0, INSERT * lengths, NEVER)
        self.rows = [row]
        for at in range(self.size - 1, -1, -1):
            lengths = self.size - at + offsets
            best = np.append(row[1:], NEVER) + DELETE
            if faults[at] < REPEATED:
                kept = np.where((lengths % 2 == 1) == (roles[at] == last), 0, REROLE) if roles[at] in ROLES else REROLE
                best = np.minimum(best, row + kept + TRUNCATED * (faults[at] == CUT) + NEVER * (lengths < 1))
            best[lengths < 0] = NEVER
            row = np.minimum(np.minimum.accumulate(best - fees) + fees, NEVER)
            self.rows.append(row)
        self.rows.reverse()

    def cost(self, at: int, length: int) -> int:
        """Distance of the turns from ``at`` on to the string of this length; very high outside the bands."""
        place = length - (self.size - at) + self.low
        return int(self.rows[at][place]) if length >= 0 and 0 <= place < len(self.rows[at]) else NEVER

    def lengths(self, at: int) -> range:
        return range(1, self.size - at - self.low + len(self.rows[at]))

    def first(self, length: int) -> str:
        return self.last if length % 2 else NEXT[self.last]

    def audit(self, at: int, length: int) -> str:
        """The least of the cheapest audits, traced through the table."""
        edits = []
        while at < self.size or length:
            cost = self.cost(at, length)
            if at < self.size and cost == self.cost(at + 1, length) + DELETE:
                edits.append("D")
                at += 1
            elif length and cost == self.cost(at, length - 1) + INSERT:
                edits.append("I")
                length -= 1
            else:
                edits.append("K" if self.roles[at] == self.first(length) else "R")
                at, length = at + 1, length - 1
        return "".join(edits)


def quick_cost(roles: list[str], faults: list[int]) -> int:
    """What a repair costs that deletes every faulty turn and lets the others alternate."""
    cost, expected = 0, None
    for role, fault in zip(roles, faults, strict=True):
        if fault != SOUND:
            cost += DELETE
        else:
            cost += REROLE * (role not in ROLES or expected not in (None, role))
            expected = NEXT[expected or (role if role in ROLES else "u")]
    # Another first or last role takes one more turn each.
    return cost + 2 * INSERT


def piece_repairs(letters: str) -> dict[tuple[str, str], Repair]:
    """The cheapest repair of some turns for every first and last role that they may end up with."""
    roles, faults = read_letters(letters)
    incumbent = quick_cost(roles, faults) + DELETE * len(roles[: roles.index("s")] if "s" in roles else []) + DELETE
    found: dict[tuple[str, str], tuple[int, list]] = {("", ""): (DELETE * len(roles), [lambda: "D" * len(roles)])}

    def offer(ends: tuple[str, str], cost: int, audit) -> None:
        if cost < found.get(ends, (NEVER, []))[0]:
            found[ends] = (cost, [])
        if cost < NEVER and cost == found[ends][0]:
            found[ends][1].append(audit)

    openings = [i for i, role in enumerate(roles) if role == "s" and faults[i] < REPEATED]
    for i in openings:
        after = len(roles) - i - 1
        price = DELETE * (i + after) + TRUNCATED * (faults[i] == CUT)
        offer(("s", "s"), price, lambda i=i, after=after: "D" * i + "K" + "D" * after)
    for last in ROLES:
        table = Alignment(roles, faults, last, incumbent)
        for length in table.lengths(0):
            offer((table.first(length), last), table.cost(0, length), lambda t=table, n=length: t.audit(0, n))
        for i in openings:
            price = DELETE * i + TRUNCATED * (faults[i] == CUT)
            for length in table.lengths(i + 1):
                if table.first(length) == "u":
                    audit = lambda t=table, i=i, n=length: "D" * i + "K" + t.audit(i + 1, n)
                    offer(("s", last), price + table.cost(i + 1, length), audit)
    return {ends: (cost, min(audit() for audit in audits)) for ends, (cost, audits) in found.items()}


@lru_cache(maxsize=1 << 16)
def cheapest_repair(letters: str, piece: int = PIECE) -> Repair:
    """Cost and audit of the cheapest repair of a whole conversation."""
    held: dict[str, Repair] = {"": (0, "")}
    for start in range(0, len(letters), piece):
        joined: dict[str, Repair] = {}
        for (first, last), (cost, audit) in piece_repairs(letters[start : start + piece]).items():
            for role, (paid, edits) in held.items():
                if not first or first in NEXT[role]:
                    ends = last or role
                    joined[ends] = min(joined.get(ends, (NEVER, "")), (paid + cost, edits + audit))
        held = joined
    return min(held[role] for role in ("", "a") if role in held)


def audits(conversations: DataFrame) -> DataFrame:
    """Adds the faults, cost and audit that follow from each conversation's ``letters``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for letters in batch.column("letters").to_pylist():
                roles, faults = read_letters(letters)
                cost, audit = cheapest_repair(letters)
                illegal = sum(b not in NEXT.get(a, "") for a, b in zip(roles[:-1], roles[1:], strict=True))
                rows.append((faults.count(BLANK), faults.count(REPEATED), faults.count(CUT), illegal, cost, audit))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            counts = [pa.array(column, pa.int64()) for column in columns[:5]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), *counts, pa.array(columns[5], pa.string())],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
            )

    return conversations.select("conv_id", "gaps", "letters").mapInArrow(judge, FOUND)


FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def turn_letters(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns as letters, in order, and how many numbers are missing."""
    c = F.col
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    said = turns.withColumns({"blank": last == "", "cut": ~last.isin(".", "!", "?")})
    same = said.groupBy("conv_id", "turn", "role", "digest", "blank", "cut").agg(F.count(F.lit(1)).cast("int").alias("rows"))
    # The least (numbered, turn) is a text's first occurrence; those without a number come first.
    place = F.struct(c("turn").isNotNull().alias("numbered"), "turn")
    keys = ["conv_id", "role", "digest"]
    firsts = same.groupBy(*keys).agg(F.min(place).alias("first")).toDF(*(f"of_{k}" for k in keys), "first")
    match = [c(k).eqNullSafe(c(f"of_{k}")) for k in keys]
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "u", 0).when(initial == "a", 4).when(initial == "s", 8).otherwise(12) + 65
    again = F.char(role + F.when(c("blank"), BLANK).otherwise(REPEATED))
    once = F.char(role + F.when(c("blank"), BLANK).when(c("cut"), CUT).otherwise(SOUND))
    letters = F.when(c("first").eqNullSafe(place), F.concat(once, F.repeat(again, c("rows") - 1))).otherwise(
        F.repeat(again, c("rows"))
    )
    block = F.coalesce(F.floor(c("turn") / PIECE), F.lit(-(2**62)))
    blocks = (
        same.join(firsts, match[0] & match[1] & match[2])
        .select("conv_id", block.alias("block"), F.struct(place, "role", "digest", letters.alias("letters")).alias("row"), "turn")
        .groupBy("conv_id", "block")
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list("row")), lambda row: row["letters"]), "").alias("letters"),
            F.min("turn").alias("least"),
            F.max("turn").alias("most"),
            F.size(F.collect_set("turn")).alias("turns"),
        )
    )
    return blocks.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("block", "letters"))), lambda part: part["letters"]), ""
        ).alias("letters"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
    )


def repaired_hashes(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Adds the SHA-256 of each repaired conversation, one ``role:text`` a line.

    Each conversation's result stands before its turns in the stream, so a task holds one
    batch of turns at a time, however long a conversation is.
    """
    names = [field for field in found.columns if field != "conv_id"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, edits, role, running, lines = None, iter(""), "", hashlib.sha256(), 0

        def write(line: str) -> None:
            nonlocal lines
            running.update(("\n" * (lines > 0) + line).encode())
            lines += 1

        def insert_until_turn() -> str:
            nonlocal role
            for edit in edits:
                if edit != "I":
                    return edit
                role = NEXT[role][-1]
                write(f"{ROLES[role]}:")
            return ""

        def finish() -> Iterator[dict]:
            if head is not None:
                insert_until_turn()
                yield {**head, "repaired_sha256": running.hexdigest()}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["found"] is not None:
                    done += finish()
                    head = {"conv_id": row["conv_id"], **row["found"]}
                    edits, role, running, lines = iter(head["audit"]), "", hashlib.sha256(), 0
                    continue
                edit = insert_until_turn()
                if edit == "K":
                    role = row["role"][:1]
                    write(f"{row['role']}:{row['text']}")
                elif edit == "R":
                    role = NEXT[role][-1]
                    write(f"{ROLES[role]}:{row['text']}")
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=RESULT)
        if head is not None:
            yield pa.RecordBatch.from_pylist(list(finish()), schema=RESULT)

    heads = found.select("conv_id", F.struct(*names).alias("found"))
    stream = heads.unionByName(turns, allowMissingColumns=True)
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "headless", "turn", "role", "digest")]
    return (
        stream.withColumn("headless", F.col("found").isNull())
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "found", "role", "text")
        .mapInArrow(follow, f"{FOUND}, repaired_sha256 string")
    )


RESULT = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults, cheapest repair and the repaired text's hash.

    ``conversations`` may list further conv_ids, which are reported even if they have no turns.
    """
    space = F.lit(" ")
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    letters = turn_letters(turns)
    if conversations is not None:
        empty = conversations.select("conv_id", F.lit("").alias("letters"), F.lit(0).cast("long").alias("gaps"))
        letters = (
            letters.unionByName(empty.distinct())
            .groupBy("conv_id")
            .agg(F.max("letters").alias("letters"), F.max("gaps").alias("gaps"))
        )
    return repaired_hashes(turns, audits(letters))
