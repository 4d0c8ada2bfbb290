"""Repair of conversations whose turns are damaged.

A sound conversation is a system turn, if any, followed by pairs of user and
assistant turns.  `repaired_turns` makes each conversation sound by the cheapest
edits: keep a turn (free), give it the other role (3), delete it (4) or insert an
empty turn (3).  Blank and repeated turns must go, and a truncated one that stays
costs 3 more.  Of equally cheap repairs the one whose edits, written as letters
(D, I, K, R), come first in ASCII order is made.

The cost of finishing depends only on what the last turn kept was, so a conversation
has four costs before each turn.  They are computed from its end to its beginning,
but the edits are chosen from the beginning.  Keeping all costs would take memory in
proportion to the conversation.  So they are kept only at checkpoints (`checkpoints`),
which lie the farther apart the longer a conversation is, as square roots do; on the
way forward the costs between two checkpoints are computed again.  Rows pass through
both ways as sorted streams, and a task holds one block of a conversation at a time.

Turns are taken in the order of their numbers, null first, then of role and text.  A
null role or text counts as one space, a null conversation as one of its own.  Extra
columns are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postgrain.llm.stage import staged

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Characters that leave a turn blank.
BLANKS = " \t\n\x0b\x0c\r"
#: Rows that a task passes on at once.
_ROWS = 500

#: What the last turn kept was: none, a system, a user or an assistant turn; the turn that may
#: follow by its role's initial; and whether a conversation may end so.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_MAY_END = (True, False, False, True)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: Costs before a turn, by what the last turn kept was.
Costs = tuple[int, int, int, int]


def _dialogue_turn(state: int) -> int:
    """The user or assistant turn that may follow."""
    return _ASSISTANT if state == _USER else _USER


_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
_REPAIRED = pa.schema([*_TURNS, ("edit", pa.string()), ("new_role", pa.string())])
_CHECKPOINTS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("costs", pa.list_(pa.int64()))])
_SUMMARY = pa.schema([*[(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                      ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


@lru_cache(1 << 16)
def _edits(code: str, after: Costs) -> tuple[tuple[int, ...], tuple[tuple[tuple[int, str, int], ...], ...]]:
    """The least costs before a turn, and for each state the edits that may be made there:
    (cost to the end, letter, next state).

    `code` is the initial of the turn's role and the initial of its fault, if any."""
    initial, fault = code[:1], code[1:]
    extra = TRUNCATED if fault == "t" else 0
    edits: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if fault not in ("b", "d"):
            turn = _dialogue_turn(state)
            found.append((RELABEL + extra + after[turn], "R", turn))
            if initial in _NEXT[state]:
                kept = _NEXT[state][initial]
                found.append((extra + after[kept], "K", kept))
        edits.append(found)
    return _with_inserts(edits)


def _with_inserts(edits):
    """Let turns be inserted first: two in a row lead from any state to any that they can reach."""
    least = [min((cost for cost, _, _ in found), default=1 << 60) for found in edits]
    for _ in range(3):
        least = [min(cost, INSERT + least[_dialogue_turn(state)]) for state, cost in enumerate(least)]
    every = tuple((*found, (INSERT + least[_dialogue_turn(state)], "I", _dialogue_turn(state)))
                  for state, found in enumerate(edits))
    return tuple(least), every


#: Costs and edits after the last turn.
_END = _with_inserts([[(0, "", state)] if may else [] for state, may in enumerate(_MAY_END)])


def _costs(code: str, after: Costs) -> Costs:
    """The costs before a turn, less the least of them: only differences matter, and these are few."""
    costs, _ = _edits(code, after)
    least = min(costs)
    return tuple(c - least for c in costs)


def _choose(state: int, costs: Iterable[int], edits) -> Iterator[tuple[str, int]]:
    """The (letter, new state) of the inserts before a turn and of what is done to it."""
    letter = "I"
    while letter == "I":
        # Edits are tight if they lead to the end at the least cost; the first letter wins.
        _, letter, state = min((e for e in edits[state] if e[0] == costs[state]), key=lambda e: e[1])
        yield letter, state


def _block(place: Column) -> Column:
    """The block of a conversation that a turn (from 0) is in: blocks begin at turns 0, 64, 256, 576 and so on."""
    return F.floor(F.sqrt(place.cast("double")) / 8)


def marked_turns(turns: DataFrame) -> DataFrame:
    """`turns` (conv_id, turn, role, text) with each one's `place` in its conversation, from 0, and
    its first `fault`: blank, duplicate (role and text stand earlier), truncated or none."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again")
    fault = F.when(end == "", "blank").when(F.col("again") > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    return rows.withColumn("again", F.row_number().over(same)).withColumn("place", F.row_number().over(order).cast("long") - 1) \
        .select("conv_id", "turn", "role", "text", "place", F.coalesce(fault, F.lit("")).alias("fault"))


def _code() -> Column:
    return F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), F.substring("fault", 1, 1))


def checkpoints(marked: DataFrame) -> DataFrame:
    """(conv_id, place, costs): for each block of a conversation but its last, the block's first
    place and the costs after its last turn."""

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for conv_id, conversation in groupby(_rows(batches), key=itemgetter("conv_id")):
                costs, block = _END[0], None
                for row in conversation:
                    if block not in (None, row["block"]):
                        yield {"conv_id": conv_id, "place": (8 * row["block"]) ** 2, "costs": costs}
                    block, costs = row["block"], _costs(row["code"], costs)
        return _batches(found(), _CHECKPOINTS)

    # Conversations of one block need no checkpoint.
    longer = marked.where(_block(F.col("place")) > 0).select("conv_id").distinct()
    rows = marked.alias("a").join(longer.alias("b"), F.expr("a.conv_id <=> b.conv_id"), "left_semi")
    return rows.select("conv_id", "place", _block(F.col("place")).alias("block"), _code().alias("code")).repartition(
        "conv_id").sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(backward, from_arrow_schema(_CHECKPOINTS))



def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of `turns` (conv_id, turn, role, text), and every inserted one, with its `fault`, the
    `edit` made (D, I, K or R) and its `new_role`, null if deleted.  An inserted turn has only these two
    and an empty text.  Rows come in order, a conversation at a time, within one task."""
    marked = staged(marked_turns(turns), "marked-turns")
    marks = marked.select("conv_id", "place", F.lit(1).alias("kind"), "turn", "role", "text", "fault", _code().alias("code"))
    rows = marks.unionByName(checkpoints(marked).withColumn("kind", F.lit(0)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "kind").withColumn("block", _block(F.col("place")))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
        return _batches((row for _, conversation in conversations for row in _repaired(conversation)), _REPAIRED)

    return ordered.select("conv_id", "block", "kind", "turn", "role", "text", "fault", "code", "costs").mapInArrow(
        forward, from_arrow_schema(_REPAIRED))


def _repaired(conversation: Iterator[dict]) -> Iterator[dict]:
    """The edited turns of one conversation, a block at a time."""
    state = _NOTHING
    for _, rows in groupby(conversation, key=itemgetter("block")):
        block = list(rows)
        is_last = block[0]["kind"] == 1  # the others begin with their checkpoint
        after = _END[0] if is_last else tuple(block.pop(0)["costs"])
        steps = []
        for row in reversed(block):
            steps.append(_edits(row["code"], after))
            after = _costs(row["code"], after)
        for row in block:
            for letter, state in _choose(state, *steps.pop()):
                yield _edited(row, letter, state)
        if is_last:
            for letter, state in _choose(state, *_END):
                if letter:
                    yield _edited(block[-1], letter, state)


def _edited(row: dict, letter: str, state: int) -> dict:
    if letter == "I":
        return {"conv_id": row["conv_id"], "text": "", "edit": "I", "new_role": _ROLES[state]}
    role = {"D": None, "K": row["role"], "R": _ROLES.get(state)}[letter]
    return {**{c: row[c] for c in ("conv_id", "turn", "role", "text", "fault")}, "edit": letter, "new_role": role}


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns`: conv_id, missing turn numbers (gaps), turns by fault,
    neighbours whose roles may not follow each other (illegal), the repair's cost and its edits'
    letters (audit), and the SHA-256 of the repaired turns, `role:text` on a line each."""

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
        return _batches((_summary(conv_id, conversation) for conv_id, conversation in conversations), _SUMMARY)

    return repaired_turns(turns).mapInArrow(summaries, from_arrow_schema(_SUMMARY))


def _summary(conv_id: int | None, conversation: Iterable[dict]) -> dict:
    count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, separator = [], hashlib.sha256(), b""
    first = turn = role = None
    numbers = 0
    for row in conversation:
        audit.append(row["edit"])
        count["cost"] += {"D": DELETE, "I": INSERT, "K": 0, "R": RELABEL}[row["edit"]]
        if row["edit"] in "KR" and row["fault"] == "truncated":
            count["cost"] += TRUNCATED
        if row["edit"] != "D":
            digest.update(separator + f"{row['new_role']}:{row['text']}".encode())
            separator = b"\n"
        if row["edit"] == "I":
            continue
        if row["fault"]:
            count[row["fault"]] += 1
        if role is not None and role[:1] + row["role"][:1] not in ("su", "ua", "au"):
            count["illegal"] += 1
        role = row["role"]
        if row["turn"] is not None and row["turn"] != turn:
            turn, numbers = row["turn"], numbers + 1
            first = turn if first is None else first
    gaps = 0 if first is None else turn - first + 1 - numbers
    return {"conv_id": conv_id, "gaps": gaps, **count, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
