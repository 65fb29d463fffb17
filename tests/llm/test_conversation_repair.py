"""Cheapest repairs against a search over all edits. The chats here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from jobstar.llm.conversation_repair import Repair, Turn, audit_conversations, repaired_turns
from jobstar.session import ship_package

#: ``fault``, ``again`` and ``cost`` clash with names that the repair uses itself.
SCHEMA = "conv_id long, turn int, role string, text string, fault string, again string, cost long"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_search(turns: list[Turn]) -> tuple[int, str]:
    """Cheapest and then first edits, kept as whole strings for every state."""

    def inserted(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                new = (cost + 5, edits + "I")
                best[FOLLOWS[state]] = min(best.get(FOLLOWS[state], new), new)
        return best

    best = inserted({"": (0, "")})
    for turn in turns:
        options = []
        for state, (cost, edits) in best.items():
            options.append((state, (cost + 2, edits + "D")))
            if turn.fault not in ("blank", "duplicate"):
                fits = turn.role[:1] == FOLLOWS[state]
                cost += 5 if turn.fault else 0
                options.append((FOLLOWS[state], (cost + (not fits), edits + ("K" if fits else "R"))))
                if state == "" and turn.role[:1] == "s":
                    options.append(("s", (cost, edits + "K")))
        best = inserted({state: min(new for at, new in options if at == state) for state, _ in options})
    return min(best[state] for state in ("", "a") if state in best)


def test_cheapest_edits():
    rng = random.Random(6)
    for _ in range(3000):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", " "], ["user"]])
        turns = [Turn(i, rng.choice(roles), "x", rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for i in range(rng.randint(0, 12))]
        repair = Repair()
        steps = [step for turn in turns for step in repair.add(turn)] + repair.close()
        assert (repair.cost, "".join(step.kind for step in steps)) == by_search(turns)


def test_edits_come_out_early():
    repair = Repair()
    settled = sum(len(repair.add(Turn(i, ("user", "assistant")[i % 2], "Yes.", None))) for i in range(10_000))
    assert settled > 9_990


def rows():
    chat = [(1, 0, "system", "Be brief."), (1, 1, "user", "How?"), (1, 2, "assistant", "So."), (1, 5, "assistant", "So.")]
    faulty = [(2, None, "user", "Hello."), (2, 1, "user", "\n "), (2, 1, None, "No role."), (2, 3, "assistant", None), (2, 4, "assistant", "It breaks off")]
    long = [(3, i, ("user", "assistant")[i % 2], f"{i} " + "word " * 3000 + ".") for i in range(40)]
    return chat + faulty + long + [(4, 0, "user", ""), (4, 0, "user", ""), (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found.")]


def test_tables(spark):
    ship_package(spark)
    made = rows()
    turns = spark.createDataFrame([(*r, "x", None, 7) for r in made], SCHEMA).repartition(5)
    audits = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns).collect()}
    kept = {key: "\n".join(f"{r.role}:{r.text}" for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.place) if r.conv_id == key) for key in audits}
    assert {key: hashlib.sha256(text.encode()).hexdigest() for key, text in kept.items()} == {key: audit[-1] for key, audit in audits.items()}
    assert audits[1][:-1] == (2, 0, 1, 0, 1, 2, "KKKD")
    assert kept[2] == "user:Hello.\nassistant:No role."
    assert audits[2][:-1] == (1, 2, 0, 1, 3, 7, "KRDDD")
    assert audits[3][:-1] == (0, 0, 0, 0, 0, 0, "K" * 40) and kept[3].count("word") == 120_000
    assert audits[4] == (0, 2, 0, 0, 1, 4, "DD", hashlib.sha256(b"").hexdigest())
    assert audits[None][:-1] == (0, 0, 0, 0, 0, 0, "KK")
    assert audit_conversations(turns.limit(0)).count() == 0 and repaired_turns(turns.limit(0)).count() == 0
