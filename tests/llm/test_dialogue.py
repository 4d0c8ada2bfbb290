import hashlib
import random

import pytest

from postgrain.llm import dialogue

# Made up for the test: turns with every kind of fault, and roles that no dialogue has.
TEXTS = ["Yes.", "Yes.", "Why?", "Well", "", " \n", None, "One! two ", "cut\x0b", "Ende。"]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]


def expected(turns):
    """The repair of one conversation, with the cheapest edits to every turn kept in full."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        rest = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))
    # What was kept last leads to the least (cost, edits, repaired turns); "" stands for nothing.
    best = {"": (0, "", [])}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        for _ in range(3):
            for last, (cost, edits, kept) in list(best.items()):
                new = follows[last][-1]
                option = (cost + 3, edits + "I", [*kept, names[new] + ":"])
                best[new] = min(best.get(new, option), option)
        return best

    for (_, role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for last, (cost, edits, kept) in inserted(best).items():
            options = [(last, cost + 4, "D", [])]
            if fault not in ("blank", "duplicate"):
                extra, new = 3 * (fault == "truncated"), follows[last][-1]
                options.append((new, cost + 3 + extra, "R", [f"{names[new]}:{text}"]))
                if role[:1] and role[:1] in follows[last]:
                    options.append((role[0], cost + extra, "K", [f"{role}:{text}"]))
            for new, total, letter, turn in options:
                option = (total, edits + letter, kept + turn)
                after[new] = min(after.get(new, option), option)
        best = after
    cost, edits, kept = min(found for last, found in inserted(best).items() if last in ("", "a"))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("longest, conversations", [(7, 400), (1500, 8)])
def test_repairs_are_cheapest_and_first_in_order(spark, longest, conversations):
    pick = random.Random(longest)
    rows = []
    for conv_id in [None, *range(1, conversations)]:
        for turn in range(pick.randint(1, longest)):
            text = pick.choice(TEXTS) if pick.random() < 0.3 else f"Turn {turn}{pick.choice('..?x')}"
            rows.append((conv_id, pick.choice([turn, turn, turn, turn + 2, None]), pick.choice(ROLES[: pick.choice([2, 8])]), text, "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    want = {}
    for conv_id, turn, role, text, _ in rows:
        want.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_summary(turns.repartition(5)).collect()}
    assert got == {conv_id: expected(turns) for conv_id, turns in want.items()}


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello!"), (1, 2, "user", "Bye.")],
                                  "conv_id long, turn long, role string, text string")
    rows = dialogue.repaired_turns(turns).select("edit", "new_role", "text").collect()
    assert [tuple(r) for r in rows] == [
        ("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello!"), ("K", "user", "Bye."), ("I", "assistant", "")]


def test_no_conversations(spark):
    assert dialogue.repair_summary(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
