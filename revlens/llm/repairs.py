"""Repair of damaged conversations by cheapest edits, computed block by block with precomputed tables.

A repaired conversation holds an optional system turn and then pairs of a user and an assistant
turn, or nothing.  Four states say what may come next.  While turns are read, each state has the
cost of the cheapest edits that lead to it; less their minimum, only a few such vectors exist.  So
all transitions of a vector over a block of turns are computed once, and a conversation is
processed by one lookup a block.  Following the blocks backward gives the edits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: States: nothing kept yet, and after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A user turn may follow every state but USER, which an assistant turn must follow.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: What the cheapest imitation of one state (column) from another (row) costs at most; a state
#: that costs more than that way can't lead to cheapest edits.
IMITATE = ((0, 0, 2, 0), (4, 0, 2, 4), (5, 2, 0, 2), (3, 0, 2, 0))
#: Turns are symbols: "x" must be deleted; others are the role's initial ("o" for unknown roles), in upper case when truncated.
SYMBOLS = "xsuaoSUAO"
#: Turns of a block, and turns whose texts are held while their edits are open.
BLOCK, HELD = 3, 3000
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
ROLES = {USER: "user", ASSISTANT: "assistant"}


def _moves(state: int, symbol: str) -> Iterator[tuple[int, str, int]]:
    """Ways to treat one turn, with up to two inserted before it: cost, initials of the edits and next state."""
    kind, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    for inserted in range(3):
        cost, edits = INSERT * inserted, "I" * inserted
        yield cost + DELETE, edits + "D", state
        if kind != "x":
            following = NEXT[state]
            if kind == "sua"[following - 1] or (kind == "s" and state == START):
                yield cost + extra, edits + "K", SYSTEM if kind == "s" else following
            yield cost + REROLE + extra, edits + "R", following
        state = NEXT[state]


class BlockTables:
    """Transitions of all cost vectors over all blocks of up to BLOCK turns.

    A vector holds, for each state, the cost above the minimum and the rank of its edits in
    alphabetic order, or None.  Edits of equal cost are told apart by rank, so ties fall to the
    least edits.  No edits begin others of the same cost, so the order can't change later.
    """

    def __init__(self):
        self.vectors, self.numbers = [((0, 0), None, None, None)], {}
        self.numbers[self.vectors[0]] = 0
        single, at = {}, 0
        while at < len(self.vectors):
            for symbol in SYMBOLS:
                single[at, symbol] = self._step(self.vectors[at], symbol)
            at += 1
        self.table = dict(single)
        shorter = single
        for _ in range(BLOCK - 1):
            shorter = {(v, block + symbol): self._joined(shorter[v, block], single[shorter[v, block][0], symbol])
                       for v, block in shorter for symbol in SYMBOLS}
            self.table |= shorter

    def _step(self, vector: tuple, symbol: str) -> tuple[int, int, tuple]:
        best = [None] * 4
        for state, entry in enumerate(vector):
            if entry:
                for cost, edits, following in _moves(state, symbol):
                    way = (entry[0] + cost, entry[1], edits, state)
                    if best[following] is None or way < best[following]:
                        best[following] = way
        open_ = [way if way and not any(other and other[0] + IMITATE[s][q] < way[0] for s, other in enumerate(best)) else None
                 for q, way in enumerate(best)]
        least = min(way[0] for way in open_ if way)
        order = sorted(way[1:3] for way in open_ if way)
        following = tuple(way and (way[0] - least, order.index(way[1:3])) for way in open_)
        if following not in self.numbers:
            self.numbers[following] = len(self.vectors)
            self.vectors.append(following)
        return self.numbers[following], least, tuple(way and (way[3], way[2]) for way in open_)

    @staticmethod
    def _joined(first: tuple, second: tuple) -> tuple[int, int, tuple]:
        ways = tuple(way and (first[2][way[0]][0], first[2][way[0]][1] + way[1]) for way in second[2])
        return second[0], first[1] + second[1], ways

    def end(self, number: int) -> tuple[int, int, str]:
        """The cheapest way to end: its cost above the minimum, the state it starts from and the turns inserted."""
        tails = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, _, state = min((entry[0] + INSERT * len(tails[state]), entry[1], state) for state, entry in enumerate(self.vectors[number]) if entry)
        return cost, state, tails[state]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """The tables, built once in each worker."""
    return BlockTables()


class _Repair:
    """Repairs one conversation whose turns arrive in order; the texts of at most HELD turns are held."""

    def __init__(self):
        self.tables = block_tables()
        self.vector, self.cost = 0, 0
        self.symbols, self.turns = [], []
        # Per state: the edits so far (a chain of parts) and the hash of the repaired text.
        self.open = {START: (None, hashlib.sha256(), True)}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.before = self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        visible = VISIBLE.search(text)
        fault = "blank" if not visible else "duplicate" if repeated else None
        if not fault and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        if fault:
            self.counts[fault] += 1
        kind = role[:1]
        if self.before is not None and self.before + kind not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = kind
        if turn is not None:
            self.distinct += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        known = kind if kind in ("s", "u", "a") else "o"
        self.symbols.append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        self.turns.append((role, text))
        if len(self.turns) == HELD:
            self.open = {state: self._traced(state) for state, entry in self._advance() if entry}

    def _advance(self):
        """Process the held turns by lookups and note each block's way back."""
        symbols, self.ways = "".join(self.symbols), []
        for at in range(0, len(symbols), BLOCK):
            self.vector, cost, way = self.tables.table[self.vector, symbols[at:at + BLOCK]]
            self.cost += cost
            self.ways.append(way)
        self.held, self.symbols, self.turns = self.turns, [], []
        return enumerate(self.tables.vectors[self.vector])

    def _traced(self, state: int, tail: str = "") -> tuple:
        """Edits that lead to ``state`` over the held turns, found from the last block to the first, and the text they give."""
        parts = [tail]
        for way in reversed(self.ways):
            state, edits = way[state]
            parts.append(edits)
        edits = "".join(reversed(parts))
        chain, digest, empty = self.open[state]
        digest, lines, turns = digest.copy(), [], iter(self.held)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
            lines.append(f"{role if edit == 'K' else ROLES[state]}:{text}")
        if lines:
            digest.update((("" if empty else "\n") + "\n".join(lines)).encode())
        return (chain, edits), digest, empty and not lines

    def result(self) -> tuple:
        self._advance()
        cost, state, tail = self.tables.end(self.vector)
        chain, digest, _ = self._traced(state, tail)
        parts = []
        while chain:
            chain, edits = chain
            parts.append(edits)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.counts.values(), self.cost + cost, "".join(reversed(parts)), digest.hexdigest()


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _repaired(conv_type: pa.DataType):
    names = ["conv_id", *(column.split()[0] for column in RESULT.split(", "))]
    types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key = repair = None
        for batch in batches:
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv != key:
                    if repair:
                        yield key, *repair.result()
                    key, repair = conv, _Repair()
                repair.add(*turn)
        if repair:
            yield key, *repair.result()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = finished(batches)
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
    return run


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that make it a regular one.

    Turns are taken by number, those without one first, then by role and text.  Regular are an
    optional system turn and one or more pairs of user and assistant turns, or no turn at all; a
    role counts by its first letter.  A turn is ``blank`` when it has no visible character, else
    ``duplicate`` when role and text occurred before in the conversation, else ``truncated`` when
    it doesn't end in ``.``, ``!`` or ``?``.  Edits are Keep (free), Rerole to user or assistant
    (2), Delete (3; blank and duplicate turns must go) and Insert an empty turn (2); a truncated
    turn that stays adds 1.

    Returns one row per conversation: ``conv_id``, ``gaps`` (missing turn numbers), the number of
    turns with each fault, ``illegal`` (neighbours whose roles can't follow each other), ``cost``,
    ``audit`` (the edits' initials in order; of equally cheap ones the first in the alphabet) and
    ``repaired_sha256`` (of the repaired lines ``role:text``).

    A null role or text counts as one space; null conversations are one conversation; other
    columns are not read and an empty table gives an empty result.  Turns are shuffled once and
    read in order; a conversation of any length is held in part only.
    """
    spaced = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), spaced(role).alias("role"), spaced(text).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = (rows.repartition("conv_id").withColumn("repeated", place > 1)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    conv_type = rows.schema["conv_id"].dataType
    return ordered.mapInArrow(_repaired(to_arrow_type(conv_type)), f"conv_id {conv_type.simpleString()}, {RESULT}")
