"""Conversations checked turn by turn and repaired with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.

1. Equal turns are merged with their number, faults are marked, and every turn gets its place, all on narrow rows without texts.
2. Conversations are cut into chunks of bounded size.  For each state in which a chunk may begin and end, dynamic programming finds
   its cheapest edits.  Equally cheap ones compare as text: the audits are linked nodes that share their beginnings, and a search over
   ancestors at powers of two, by rolling hash, finds the first letter in which two differ.  Equal hashes are verified.
3. The chunks of a conversation are put together, and the edits applied to its texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covary.llm import flat_text as T
from covary.llm.storage import stored
from covary.operators.ranks import rows_below

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Turns of a chunk; only copies of its last turn may exceed it.
CHUNK = 512
WHITE = " \t\n\x0b\f\r"

#: A turn's fault: none, an end without a sentence mark, or one that it can't stay with.
SOUND, TRUNCATED, REFUSED = 0, 1, 2

#: States: nothing yet, after the system's, a user's and an assistant's turn.  A conversation may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The state that a new or changed turn leads to.
MADE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

_PRIME = (1 << 61) - 1


class Audits:
    """Strings of edits that share their beginnings: each is a node with its last letter and its ancestors at powers of two."""

    def __init__(self):
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, parent: int, letter: str) -> int:
        up = [parent]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * 1_000_003 + ord(letter)) % _PRIME)
        self.up.append(up)
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def _above(self, node: int, steps: int) -> int:
        while steps:
            k = steps.bit_length() - 1
            node, steps = self.up[node][k], steps - (1 << k)
        return node

    def _same(self, x: int, y: int) -> bool:
        """Whether two nodes of one depth hold the same string."""
        while x != y:
            if self.letter[x] != self.letter[y]:
                return False
            x, y = self.up[x][0], self.up[y][0]
        return True

    def less(self, x: int, y: int) -> bool:
        """Whether the string of ``x`` comes before that of ``y``."""
        common = min(self.depth[x], self.depth[y])
        a, b = self._above(x, self.depth[x] - common), self._above(y, self.depth[y] - common)
        if self.hash[a] == self.hash[b]:
            return self.depth[x] < self.depth[y] if self._same(a, b) else self.text(x) < self.text(y)
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                a, b = self.up[a][k], self.up[b][k]
        if not self._same(self.up[a][0], self.up[b][0]):
            return self.text(x) < self.text(y)
        return self.letter[a] < self.letter[b]


def cheapest_edits(turns: list[tuple[str, int, int]], start: int = START) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits from ``start`` to every state in which ``turns`` (initial, fault, copies) can end.

    Equally cheap audits: the least as text.  All copies of a turn but the first are deleted.
    """
    audits = Audits()
    best: dict[int, tuple[int, int]] = {start: (0, 0)}

    def offer(found: dict, state: int, cost: int, parent: int, letter: str) -> None:
        known = found.get(state)
        if known is None or cost < known[0]:
            found[state] = cost, audits.add(parent, letter)
        elif cost == known[0]:
            node = audits.add(parent, letter)
            if audits.less(node, known[1]):
                found[state] = cost, node

    for k, (initial, fault, copies) in enumerate(turns):
        for _ in range(2):  # three new turns in a row lead no further than one
            for state, (cost, node) in list(best.items()):
                offer(best, MADE[state], cost + INSERT_COST, node, INSERT)
        found: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(found, state, cost + DELETE_COST, node, DELETE)
            if fault != REFUSED:
                stays = cost + TRUNCATED_COST * (fault == TRUNCATED)
                offer(found, MADE[state], stays + REROLE_COST, node, REROLE)
                if initial in AFTER[state]:
                    offer(found, AFTER[state][initial], stays, node, KEEP)
        if k < len(turns) - 1:
            for _ in range(copies - 1):
                found = {state: (cost + DELETE_COST, audits.add(node, DELETE)) for state, (cost, node) in found.items()}
        best = found
    copies = turns[-1][2] - 1 if turns else 0
    ways = {state: (cost + DELETE_COST * copies, audits.text(node) + DELETE * copies) for state, (cost, node) in best.items()}
    for _ in range(2):
        for state, (cost, audit) in list(ways.items()):
            ways[MADE[state]] = min(ways.get(MADE[state], (cost + INSERT_COST, audit + INSERT)), (cost + INSERT_COST, audit + INSERT))
    return ways


def apply_edits(edits: str, state: int, turns: list[int]) -> list[tuple[int | None, str | None]]:
    """What ``edits`` leave, in order: the number of the turn that stays (None for a new one) and its new role (None for its own).

    ``turns`` holds the initial and the copies of each turn.
    """
    out: list[tuple[int | None, str | None]] = []
    queue = ((k, initial) for k, (initial, copies) in enumerate(turns) for _ in range(copies))
    for edit in edits:
        if edit == INSERT:
            state = MADE[state]
            out.append((None, ROLE[state]))
            continue
        k, initial = next(queue)
        if edit == KEEP:
            state = AFTER[state][initial]
            out.append((k, None))
        elif edit == REROLE:
            state = MADE[state]
            out.append((k, ROLE[state]))
    return out


_WAYS = "conv_id long, chunk long, first string, last string, illegal long, start int, end int, cost long, edits string"
_CHOSEN = "conv_id long, chunk long, start int, edits string, illegal long, cost long, audit string"
_PLACES = "conv_id long, chunk long, place int, turn long, new_role string"
_LEFT = "conv_id long, chunk long, place int, turn_key string, said string, new_role string"
_DIGESTS = "conv_id long, sha256 string"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _rows(batch: pa.RecordBatch, *names: str):
    """Rows of the named columns as Python values."""
    return zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def _solve(batches):
    """The cheapest edits of each chunk (conv_id, chunk, and a list for each of initial, fault and copies of its turns).

    The first chunk of a conversation begins with nothing.
    """
    for batch in batches:
        rows = []
        for conversation, chunk, spoken, faults, copies in _rows(batch, "conv_id", "chunk", "initial", "fault", "copies"):
            turns = list(zip(spoken, faults, copies, strict=True))
            illegal = sum(a + b not in LEGAL for a, b in zip(spoken, spoken[1:])) + sum(copies) - len(copies)
            for start in range(4) if chunk else [START]:
                for end, (cost, edits) in cheapest_edits(turns, start).items():
                    rows.append((conversation, chunk, spoken[0], spoken[-1], illegal, start, end, cost, edits))
        yield _batch(rows, _WAYS)


def join_chunks(ways: list[dict]) -> list[tuple]:
    """The edits of each chunk (chunk, start, edits, illegal, cost, audit) that are cheapest for the whole conversation.

    What concerns the conversation stands in its first row.
    """
    chunks: dict[int, list[dict]] = {}
    for way in ways:
        chunks.setdefault(way["chunk"], []).append(way)
    best, illegal, before = {START: (0, "", ())}, 0, None
    for chunk in sorted(chunks):
        found: dict[int, tuple] = {}
        for way in chunks[chunk]:
            if way["start"] in best:
                cost, audit, steps = best[way["start"]]
                new = cost + way["cost"], audit + way["edits"], (steps, (chunk, way["start"], way["edits"]))
                if way["end"] not in found or new[:2] < found[way["end"]][:2]:
                    found[way["end"]] = new
        best, one = found, chunks[chunk][0]
        illegal += one["illegal"] + (before is not None and before + one["first"] not in LEGAL)
        before = one["last"]
    cost, audit, steps = min((best[end] for end in (START, ASSISTANT) if end in best), key=lambda way: way[:2])
    out = []
    while steps:
        steps, step = steps
        out.append((*step, None, None, None))
    return [(*out[-1][:3], illegal, cost, audit), *reversed(out[:-1])]


def _choose(batches):
    for batch in batches:
        yield _batch([(row["conv_id"], *step) for row in batch.to_pylist() for step in join_chunks(row["ways"])], _CHOSEN)


def _apply(batches):
    """What the edits leave of each chunk.  Keys of turns are only picked by their place in the batch, never read."""
    for batch in batches:
        rows, turns_before = [], 0
        for conversation, chunk, start, edits, spoken, copies in _rows(batch, "conv_id", "chunk", "start", "edits", "initial", "copies"):
            for place, (k, role) in enumerate(apply_edits(edits, start, list(zip(spoken, copies, strict=True)))):
                rows.append((conversation, chunk, place, None if k is None else turns_before + k, role))
            turns_before += len(spoken)
        left = _batch(rows, _PLACES)
        for name in ("turn_key", "said"):
            left = left.append_column(name, batch.column(name).flatten().take(left.column("turn")))
        yield left.select([field.split()[0] for field in _LEFT.split(", ")])


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with a conversation: nulls in role and text as one space, and what tells turns apart (turn_key, said) as digests."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.col("turn").cast("long")
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"), F.coalesce(turn.cast("string"), F.lit("")).alias("turn_key"),
        role.alias("role"), text.alias("text"), said.alias("said"),
    )


def _merged(keyed: DataFrame) -> DataFrame:
    """One narrow row for each distinct turn with its copies, whether it is blank, and its fault."""
    spoken = F.rtrim("text", F.lit(WHITE))
    blank = spoken == ""
    fault = F.when(blank, REFUSED).when(F.right(spoken, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    order = F.struct("turn", "role", F.left("text", F.lit(40)).alias("begins"), "said")
    narrow = keyed.select("conv_id", "turn_key", "said", order.alias("order"), blank.alias("blank"), fault.alias("fault"))
    # copies agree in every column, and with a count as its only result the aggregation needs no sort
    return narrow.groupBy(*narrow.columns).agg(F.count("*").alias("copies"))


def _marked(keyed: DataFrame) -> DataFrame:
    """The :func:`_merged` turns, each with its initial and whether it repeats an earlier one, which is a fault too."""
    distinct = stored(_merged(keyed), "turns")
    # turns that say the same differ only in their number
    number = F.struct("order.turn")
    first = distinct.groupBy("conv_id", "said").agg(F.min(number).alias("earliest"))
    again = number > F.col("earliest")
    return distinct.join(first, ["conv_id", "said"]).select(
        "conv_id", "turn_key", "said", "copies", "order", "blank", (again & ~F.col("blank")).alias("again"),
        F.when(again, REFUSED).otherwise(F.col("fault")).alias("fault"), F.substring("order.role", 1, 1).alias("initial"),
    )


def _faults(marked: DataFrame) -> DataFrame:
    """Numbers of missing turns and of faulty ones for each conversation."""
    turn = F.col("order.turn")
    return marked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - F.when(F.col("again"), 0).otherwise(1)).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("fault") == TRUNCATED).alias("truncated"),
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation of ``turns`` (conv_id, turn, role, text) and how to mend it, and the repaired turns.

    The first table has one row per conversation: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated turns, illegal successions of roles, the cost of the cheapest edits and their audit.  Its letters are K for
    a turn that stays, R for one that gets another role, D for a deleted and I for an inserted one.  The second table has the repaired
    turns in the order of (chunk, place): conv_id, chunk, place, role, text.

    Turns count in the order of their number, nulls first, then of role and text.  A null role or text counts as one space.  Rows
    without conv_id belong to no conversation.  Repeated rows are duplicates.  Texts of any length stay whole.  Other columns are not
    read, and an empty table gives two empty ones.
    """
    keyed = _keyed(turns)
    marked = stored(_marked(keyed), "turns")
    placed = rows_below(marked.select("conv_id", "turn_key", "said", "initial", "fault", "copies", "order"), ["conv_id"], "order", ["copies"])
    turn = F.struct("copies_below", "turn_key", "said", "initial", "fault", "copies")
    chunks = stored(
        placed.groupBy("conv_id", F.floor(F.col("copies_below") / CHUNK).alias("chunk")).agg(F.sort_array(F.collect_list(turn)).alias("turns")), "chunks"
    )
    ways = chunks.select("conv_id", "chunk", "turns.initial", "turns.fault", "turns.copies").mapInArrow(_solve, _WAYS)
    together = ways.groupBy("conv_id").agg(F.collect_list(F.struct(*ways.columns[1:])).alias("ways"))
    chosen = stored(together.mapInArrow(_choose, _CHOSEN), "audits")
    report = _faults(marked).join(chosen.where("audit is not null").select("conv_id", "illegal", "cost", "audit"), "conv_id")

    edited = chunks.join(chosen.select("conv_id", "chunk", "start", "edits"), ["conv_id", "chunk"])
    left = edited.select("conv_id", "chunk", "start", "edits", *[f"turns.{c}" for c in ("initial", "copies", "turn_key", "said")]).mapInArrow(_apply, _LEFT)
    texts = keyed.select("conv_id", "turn_key", "said", "role", "text").dropDuplicates(["conv_id", "turn_key", "said"])
    repaired = left.join(texts, ["conv_id", "turn_key", "said"], "left").select(
        "conv_id", "chunk", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def _digest(batches):
    now, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if conversation == now:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conversation, hashlib.sha256()
            digest.update(line.encode())
        yield _batch(done, _DIGESTS)
    if digest:
        yield _batch([(now, digest.hexdigest())], _DIGESTS)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by line breaks: conv_id, sha256.

    A digest needs the lines in turn, so the task of a conversation reads them as a stream and holds one batch at a time.
    """
    T.limit_batches(repaired.sparkSession)
    lines = repaired.select("conv_id", "chunk", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place").select("conv_id", "line").mapInArrow(_digest, _DIGESTS)
