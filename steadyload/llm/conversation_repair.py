"""Repairing conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or one optional system turn and then user and
assistant turns in pairs. Edits have costs, and the cheapest list of edits that
makes a conversation sound is a shortest path in a lattice: its nodes pair the
number of turns used with the speaker of the last turn written.

The path is found by Dijkstra's algorithm from both ends. The two searches meet
in the middle and go on until no crossing of equal cost can be missing. Of all
cheapest lists of edits, the one that comes first in the alphabet is taken.

The search needs one letter per turn, so only short records travel to it. The
texts follow once, in order, to be edited as they pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyload.llm.staging import staged

WHITESPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 2, 3, 2, 1

#: The last speaker written: nobody yet, system, user, assistant. A conversation may end with nobody or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Who speaks next, and the initials a turn may have to be kept there.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A turn's letter: its speaker's initial, in upper case if it is cut off; OTHER speakers; GONE if it has to be deleted.
OTHER, GONE = "o", "x"
LETTERS = "suaoSUAOx"
#: Conversations up to this length share the search of others with the same letters.
REMEMBERED = 64


def turn_edits(letter: str, last: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn after ``last`` spoke: name, cost, and who has spoken then."""
    yield DELETE, DELETE_COST, last
    if letter != GONE:
        extra = CUT_OFF_COST if letter.isupper() else 0
        if letter.lower() in KEPT[last]:
            yield KEEP, extra, KEPT[last][letter.lower()]
        yield REROLE, REROLE_COST + extra, NEXT[last]


#: Edits forward by letter and last speaker, and backward by letter and speaker reached.
FORWARD = {letter: [list(turn_edits(letter, last)) for last in range(4)] for letter in LETTERS}
BACKWARD = {
    letter: [[(name, cost, last) for last in range(4) for name, cost, then in FORWARD[letter][last] if then == reached] for reached in range(4)]
    for letter in LETTERS
}
INSERTED_AFTER = [[last for last in range(4) if NEXT[last] == reached] for reached in range(4)]


def edges_from(letters: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits that leave a node, which is four times the turns used plus the last speaker."""
    used, last = divmod(node, 4)
    if used < len(letters):
        for name, cost, then in FORWARD[letters[used]][last]:
            yield name, cost, 4 * used + 4 + then
    yield INSERT, INSERT_COST, 4 * used + NEXT[last]


def edges_into(letters: str, node: int) -> Iterator[tuple[str, int, int]]:
    used, reached = divmod(node, 4)
    if used:
        for name, cost, last in BACKWARD[letters[used - 1]][reached]:
            yield name, cost, 4 * used - 4 + last
    for last in INSERTED_AFTER[reached]:
        yield INSERT, INSERT_COST, 4 * used + last


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and names of the cheapest edits, by bidirectional search."""
    here, there = {0: 0}, {4 * len(letters) + last: 0 for last in ENDS}
    sides = ((here, there, [(0, 0)], edges_from, set()), (there, here, [(0, node) for node in there], edges_into, set()))
    best = min((here[node] + there[node] for node in here if node in there), default=float("inf"))
    while sides[0][2] and sides[1][2] and sides[0][2][0][0] + sides[1][2][0][0] <= best:
        reached, other, heap, edges, settled = min(sides, key=lambda side: side[2][0])
        cost, node = heappop(heap)
        if node in settled:
            continue
        settled.add(node)
        for _, more, then in edges(letters, node):
            if cost + more < reached.get(then, float("inf")):
                reached[then] = cost + more
                heappush(heap, (cost + more, then))
                if then in other:
                    best = min(best, cost + more + other[then])
    crossings = [node for node in here if node in there and here[node] + there[node] == best]
    # Nodes before a crossing that lie on a cheapest path.
    leading, stack = set(crossings), crossings
    while stack:
        node = stack.pop()
        for _, cost, before in edges_into(letters, node):
            if before not in leading and before in here and here[before] + cost == here[node]:
                leading.add(before)
                stack.append(before)
    node, names = 0, []
    while node < 4 * len(letters) or node % 4 not in ENDS:
        spent = here[node] if node in here and node in leading else best - there[node]
        name, node = min(
            (name, then)
            for name, cost, then in edges_from(letters, node)
            if (then in leading and here[then] == spent + cost) or (then in there and there[then] == best - spent - cost)
        )
        names.append(name)
    return best, "".join(names)


class Turns:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, key: object):
        self.key, self.letters, self.seen, self.turns = key, [], set(), []
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.last = None

    def add(self, turn: int | None, initial: str, end: str, digest: bytes) -> None:
        letter = initial if initial in ("s", "u", "a") else OTHER
        if not end:
            self.blank, letter = self.blank + 1, GONE
        elif digest in self.seen:
            self.duplicate, letter = self.duplicate + 1, GONE
        elif end not in ".!?":
            self.truncated, letter = self.truncated + 1, letter.upper()
        self.seen.add(digest)
        self.letters.append(letter)
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = initial
        if turn is not None:
            # Turns arrive in order, so only a change is a new one.
            self.distinct += not self.turns or self.turns[1] != turn
            self.turns = [self.turns[0] if self.turns else turn, turn]

    def report(self, remembered: Callable[[str], tuple[int, str]]) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        edits = remembered if len(self.letters) <= REMEMBERED else cheapest_edits
        return self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *edits("".join(self.letters))


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations per task, their turns in order; equal turn numbers by role and text."""
    return turns.repartition("conv").sortWithinPartitions("conv", *first, "turn", "role", "digest")


def damage_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, and the edits as ``audit``."""
    kind = turns.schema["conv"].dataType.simpleString()
    trimmed = F.rtrim("text", F.lit(WHITESPACE))
    records = turns.select("conv", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), F.right(trimmed, F.lit(1)).alias("end"))

    def report(batches):
        open_one, remembered = None, lru_cache(1 << 16)(cheapest_edits)
        for batch in batches:
            done = []
            for key, turn, _, digest, initial, end in zip(*(column.to_pylist() for column in batch.columns)):
                if open_one is None or open_one.key != key:
                    done += [open_one.report(remembered)] if open_one else []
                    open_one = Turns(key)
                open_one.add(turn, initial, end, digest)
            yield as_batch(done, batch.column(0).type)
        if open_one:
            yield as_batch([open_one.report(remembered)], batch.column(0).type)

    def as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * (len(REPORT) + 2)
        kinds = [key_type, *[pa.int64()] * len(REPORT), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", *REPORT, "audit"])

    return in_order(records).mapInArrow(report, f"conv {kind}, {', '.join(f'{name} bigint' for name in REPORT)}, audit string")


class Editor:
    """Applies a list of edits to turns that arrive one by one."""

    def __init__(self, key: object, audit: str):
        self.key, self.audit, self.at, self.place, self.last = key, audit, 0, 0, START

    def written(self, name: str, role: str, text: str) -> tuple:
        self.place += 1
        return self.key, self.place, role, text, name

    def inserted(self) -> Iterator[tuple]:
        """Turns that the list inserts at this point."""
        while self.audit[self.at : self.at + 1] == INSERT:
            self.at, self.last = self.at + 1, NEXT[self.last]
            yield self.written(INSERT, ROLES[self.last], "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        name = self.audit[self.at]
        self.at += 1
        if name == KEEP:
            self.last = KEPT[self.last][role[:1]]
            yield self.written(KEEP, role, text)
        elif name == REROLE:
            self.last = NEXT[self.last]
            yield self.written(REROLE, ROLES[self.last], text)


def edited_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """``conv``, ``place`` from 1, ``role``, ``text`` and ``edit`` of every turn left or inserted, in order."""
    kind = turns.schema["conv"].dataType.simpleString()
    # A conversation's edits travel ahead of its turns.
    heads = report.select("conv", F.lit(None).cast("int").alias("turn"), F.lit("").alias("role"), "audit", F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("kind"))
    rows = turns.select("conv", "turn", "role", F.col("text").alias("audit"), "digest", F.lit(1).alias("kind"))

    def edit(batches):
        editor = None
        for batch in batches:
            out = []
            for key, role, text, row_kind in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 5))):
                if row_kind == 0:
                    out += editor.inserted() if editor else ()
                    editor = Editor(key, text)
                else:
                    out += editor.edited(role, text)
            yield as_batch(out, batch.column(0).type)
        if editor:
            yield as_batch(list(editor.inserted()), batch.column(0).type)

    def as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = [key_type, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "place", "role", "text", "edit"])

    return in_order(heads.unionByName(rows), "kind").mapInArrow(edit, f"conv {kind}, place bigint, role string, text string, edit string")


def as_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    given = lambda column: F.coalesce(F.col(column), F.lit(" "))
    turns = rows.select(F.col(conversation).alias("conv"), F.col(turn).cast("int").alias("turn"), given(role).alias("role"), given(text).alias("text"))
    return turns.withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", "role", "text"))))


def repair_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns.

    The report counts ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` (speaker and text occurred before) or ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end), each turn by its first fault, and
    ``illegal`` changes of speaker. ``cost`` and ``audit`` give the edits: K
    keeps a turn, R gives it to the speaker whose turn it is, D deletes it and
    I inserts an empty one. Blank and duplicate turns are always deleted.

    The turns have ``place``, from 1, and ``edit``. Turns are taken by number,
    nulls first, and equal numbers by speaker and text. A null speaker or text
    counts as one space, and rows with a null conversation form one of their
    own. A conversation that loses all turns is in the report only. An empty
    table gives empty results, and other columns are ignored.
    """
    turns = as_turns(rows, conversation, turn, role, text)
    report = staged(damage_report(turns), "conversation-report")
    return report.withColumnRenamed("conv", conversation), edited_turns(turns, report).withColumnRenamed("conv", conversation)


def transcript_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``sha256`` of each repaired conversation, as lines of speaker and text.

    ``turns`` come straight from :func:`repair_conversations`, whose order they keep.
    """
    kind = turns.schema[conversation].dataType.simpleString()

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield as_batch(done, batch.column(0).type)
        if state:
            yield as_batch([(key, state.hexdigest())], batch.column(0).type)

    def as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        keys, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests, pa.string())], [conversation, "sha256"])

    return turns.select(conversation, "place", "role", "text").mapInArrow(digest, f"`{conversation}` {kind}, sha256 string")
