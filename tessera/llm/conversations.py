"""Repair the turns of conversations at the least cost, by block tables.

A conversation may open with a system turn; then user and assistant take turns, and the assistant has the
last word. Turns are kept, given to the other speaker, or deleted, and empty turns are inserted; blank and
repeated turns must go. The least cost of what is still to come depends on which speaker is due, so it is
a short vector of costs, and vectors that differ by a constant are one.

As the vectors are few, their changes over every block of four turns are worked out beforehand (the method of
the Four Russians). A conversation is then read from its end in whole blocks, by look-up. To tell which edits
reach the least cost, each block is expanded backward once more from the vector behind it, and the edits are
read forward; of equally cheap ones the first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.working import saved

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLOCK = 4
#: Turns are handed on as letters, in pieces of at most so many.
SEGMENT_TURNS = 65_536
WHITE_SPACE = " \t\n\x0b\x0c\r"
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3
_LETTERS = "abcdefghijklmnop"  # speaker (system, user, assistant, other) + 4 * fault
_SPEAKERS = str.maketrans(_LETTERS, "suax" * 4)
#: Digits of turns in block numbers: speaker, + 4 if truncated; 8 must go; 9 is no turn.
_DIGITS = str.maketrans(_LETTERS, "0123" + "8888" * 2 + "4567")
#: Who is due: 0 anyone but the assistant, 1 and 3 the user (3 may also be the end), 2 the assistant.
_NEXT = (2, 2, 3, 2)
_KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
_END = (0, 2 * INSERT, INSERT, 0)
_INSERTED, _REROLED = "uuau", "UUAU"
#: Edits by their initials: Delete, Insert, Keep, Rerole.
_INITIALS = str.maketrans("uaUA", "IIRR")


def _before(after: tuple[int, ...], digit: int) -> tuple[int, ...]:
    """Least costs from each state before a turn, from those after it."""
    if digit == 9:
        return after
    costs = [DELETE + c for c in after]
    if digit < 8:
        extra = TRUNCATED * (digit > 3)
        for state, due in enumerate(_NEXT):
            costs[state] = min(costs[state], REROLE + extra + after[due])
            if digit % 4 in _KEPT[state]:
                costs[state] = min(costs[state], extra + after[_KEPT[state][digit % 4]])
    for _ in _NEXT:
        costs = [min(c, INSERT + costs[due]) for c, due in zip(costs, _NEXT)]
    return tuple(costs)


class BlockTables:
    """Cost vectors, numbered, and how each changes over every block of turns."""

    def __init__(self) -> None:
        self.vectors, numbers, steps = [_END], {_END: 0}, []
        for vector in self.vectors:
            for digit in range(10):
                costs = _before(vector, digit)
                least = min(costs)
                found = tuple(c - least for c in costs)
                if found not in numbers:
                    numbers[found] = len(self.vectors)
                    self.vectors.append(found)
                steps.append((numbers[found], least))
        table = np.array(steps).reshape(-1, 10, 2)
        self.steps = table.tolist()
        after, cost = np.arange(len(table))[:, None], np.zeros((len(table), 1), int)
        for _ in range(BLOCK):  # one more turn in front
            cost = (cost[:, :, None] + table[after, :, 1]).swapaxes(1, 2).reshape(len(table), -1)
            after = table[after, :, 0].swapaxes(1, 2).reshape(len(table), -1)
        self.after, self.cost = after.tolist(), cost.tolist()
        self.edits = lru_cache(maxsize=200_000)(self._edits)

    def _edits(self, block: str, vector: int, state: int) -> tuple[str, int]:
        """First of the cheapest edits of a block from ``state``, given the vector behind it, and the next state."""
        offset, costs = 0, [self.vectors[vector]]
        for digit in map(int, reversed(block)):
            vector, least = self.steps[vector][digit]
            offset += least
            costs.append([c + offset for c in self.vectors[vector]])
        costs.reverse()
        edits = ""
        for here, after, digit in zip(costs, costs[1:], map(int, block)):
            if digit == 9:
                break
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[_NEXT[state]]:
                edits += _INSERTED[state]
                state = _NEXT[state]
            if here[state] == DELETE + after[state]:
                edits += "D"
                continue
            kept = _KEPT[state].get(digit % 4)
            if kept is not None and here[state] == TRUNCATED * (digit > 3) + after[kept]:
                edits += "K"
                state = kept
            else:
                edits += _REROLED[state]
                state = _NEXT[state]
        return edits, state

    def repair(self, letters: str) -> tuple[int, str]:
        """Least cost of a conversation and its edits: Delete, Keep, U or A for a turn given to the user or
        the assistant, u or a for one that is inserted."""
        digits = letters.translate(_DIGITS)
        digits += "9" * (-len(digits) % BLOCK)
        blocks = [digits[i:i + BLOCK] for i in range(0, len(digits), BLOCK)]
        vector, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            number = int(block)
            cost += self.cost[vector][number]
            vector = self.after[vector][number]
        cost += self.vectors[vector][0]
        state, edits = 0, []
        for block in blocks:
            found, state = self.edits(block, behind.pop(), state)
            edits.append(found)
        return cost, "".join(edits) + ("", "ua", "a", "")[state]


@lru_cache(maxsize=1)
def _tables() -> BlockTables:
    return BlockTables()


def _fault(first: Column) -> Column:
    """0, or the number of a turn's first fault."""
    return (F.when(F.col("last") == "", _BLANK).when(~first, _DUPLICATE)
            .when(~F.col("last").isin(".", "!", "?"), _TRUNCATED).otherwise(0))


_REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits string"


def _repaired(conversations: pd.Series) -> pd.DataFrame:
    rows = []
    for letters in conversations:
        faults = [sum(map(letters.count, _LETTERS[4 * f:4 * f + 4])) for f in (_BLANK, _DUPLICATE, _TRUNCATED)]
        speakers = letters.translate(_SPEAKERS)
        illegal = len(letters) - 1 - sum(map(speakers.count, ("su", "ua", "au")))
        cost, edits = _tables().repair(letters)
        rows.append((*faults, illegal, cost, edits.translate(_INITIALS), edits))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


class _Transcript:
    """A repaired conversation, hashed while its turns are read."""

    def __init__(self, conversation: int | None, edits: str) -> None:
        self.conversation, self._edits, self._at = conversation, edits, 0
        self._digest, self._started = hashlib.sha256(), False

    def _add(self, role: str, text: str) -> None:
        self._digest.update(f"{chr(10) * self._started}{role}:{text}".encode("utf-8", "surrogatepass"))
        self._started = True

    def _insert(self) -> None:
        while self._edits[self._at:self._at + 1] in ("u", "a"):
            self._add({"u": "user", "a": "assistant"}[self._edits[self._at]], "")
            self._at += 1

    def turn(self, role: str, text: str) -> None:
        self._insert()
        edit = self._edits[self._at]
        self._at += 1
        if edit != "D":
            self._add({"K": role, "U": "user", "A": "assistant"}[edit], text)

    def end(self) -> tuple[int | None, str]:
        self._insert()
        return self.conversation, self._digest.hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation. Its edits come first, in a row with a negative place, then its turns."""
    names, current = ["conv_id", "repaired_sha256"], None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
            if place >= 0:
                current.turn(role, text)
                continue
            if current:
                done.append(current.end())
            current = _Transcript(None if pd.isna(conv_id) else int(conv_id), text)
        yield pd.DataFrame(done, columns=names, dtype=object)
    if current:
        yield pd.DataFrame([current.end()], columns=names, dtype=object)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the least cost of its
    repair, the initials of the edits in order (``audit``), and the SHA-256 of the repaired ``role:text`` lines.

    Turns are read in order of ``turn``, nulls first, then of role and text. A null role or text counts as one
    space. Speakers are told by the first letter of their role. A turn's first fault counts: ``blank``;
    ``duplicate``, if its role and text came before; ``truncated``, if it doesn't end with a full stop,
    exclamation or question mark. ``gaps`` are missing numbers between the first and the last turn, and
    ``illegal`` counts neighbours that can't follow each other. Other columns are ignored.

    Turns are dealt out by their order, so a conversation may be as long as all others together. Only a
    letter for each of its turns, as long as its audit, is ever gathered; its texts are hashed as they pass."""
    lone = lambda column: F.coalesce(F.col(column), F.lit(" "))
    order = ["conv_id", "turn", "role"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), lone("role").alias("role"), lone("text").alias("text"))
    rows = saved(rows.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
                 .withColumn("place", F.monotonically_increasing_id()), "turns")
    marks = saved(rows.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("speaker"),
                              F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"),
                              F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("content")), "turn-marks")
    firsts = marks.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    speaker = F.when(F.col("speaker").isin(*"sua"), F.instr(F.lit("sua"), F.col("speaker")) - 1).otherwise(3)
    letter = F.substring(F.lit(_LETTERS), 4 * _fault(F.coalesce("first", F.lit(False))) + speaker + 1, F.lit(1))
    joined = lambda by, part: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(by, part))), lambda x: x[part]), "")
    letters = (marks.join(firsts, "place", "left").select("conv_id", "place", letter.alias("letter"))
               .groupBy("conv_id", F.floor(F.col("place") / SEGMENT_TURNS).alias("segment")).agg(joined("place", "letter").alias("letters"))
               .groupBy("conv_id").agg(joined("segment", "letters").alias("letters")))
    repaired = saved(letters.select("conv_id", F.pandas_udf(_repaired, _REPAIR)("letters").alias("_found")).select("conv_id", "_found.*"), "repairs")
    gaps = marks.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(F.coalesce(
        F.try_subtract(F.max("turn"), F.min("turn")) + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    plans = repaired.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("edits").alias("text"))
    digests = plans.union(rows.select("conv_id", "place", "role", "text")).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "place").mapInPandas(_digests, "conv_id long, repaired_sha256 string")
    same = lambda other: repaired.conv_id.eqNullSafe(other.conv_id)
    return repaired.join(gaps, same(gaps)).join(digests, same(digests)).select(
        repaired.conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
