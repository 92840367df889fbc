"""Repair of conversations against a trial of all edits; the chat turns are made up here."""

from __future__ import annotations

import itertools
import random

from transitlake.llm import conversations
from transitlake.llm.conversations import cheapest_audit, conversation_audits, ordered_messages, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, n long, edits string"


def sound(roles) -> bool:
    """Whether roles (None: free to choose) can be read as nothing, or a system message or none and then full pairs."""
    for system in (0, 1):
        rest = roles[system:]
        if (not system or roles[:1] == ["s"]) and rest and len(rest) % 2 == 0:
            if all(role in (None, "ua"[i % 2]) for i, role in enumerate(rest)):
                return True
    return not roles


def cheapest_of_all(messages) -> tuple[int, str]:
    best = None
    for inserts in itertools.product(range(3), repeat=len(messages) + 1):
        for edits in itertools.product("DKR", repeat=len(messages)):
            if sum(inserts) > 3 or any(e != "D" and fault in "bd" for e, (_, fault) in zip(edits, messages)):
                continue
            roles, cost, audit = [None] * inserts[0], 3 * sum(inserts), "I" * inserts[0]
            for (role, fault), edit, more in zip(messages, edits, inserts[1:]):
                cost += {"D": 4, "K": 0, "R": 3}[edit] + 3 * (fault == "t" and edit != "D")
                roles += [role if edit == "K" else None] * (edit != "D") + [None] * more
                audit += edit + "I" * more
            if sound(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_cheapest_audit_equals_a_trial_of_all():
    random.seed(7)
    for _ in range(150):
        messages = [(random.choice("suaua-"), random.choice("---btd")) for _ in range(random.randint(1, 4))]
        cost, edits, roles = cheapest_audit("".join(map("".join, messages)))
        assert (cost, "".join(edits)) == cheapest_of_all(messages)
        assert len(edits) == len(roles) == len(messages)


def test_equal_hashes_are_verified(monkeypatch):
    random.seed(8)
    texts = ["".join(random.choice("sua") + random.choice("-t") for _ in range(12)) for _ in range(40)]
    right = [cheapest_audit(text) for text in texts]
    monkeypatch.setattr(conversations, "PRIME", 2)
    cheapest_audit.cache_clear()
    assert [cheapest_audit(text) for text in texts] == right
    cheapest_audit.cache_clear()


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be short."), (1, 1, "user", "Hi."), (1, 3, "user", "Hi."), (1, 4, "user", "cut off"),
        (2, None, "user", None), (2, 5, None, "No role."),
        (None, 1, "assistant", "Alone."), (3, 1, "user", "Hello?"), (3, 2, "assistant", "Hello!"),
    ]
    messages = spark.createDataFrame([(*row, -1, "clash") for row in rows], SCHEMA)
    ordered = ordered_messages(messages)
    audits = conversation_audits(ordered)
    found = {r["conversation"]["conv_id"]: r for r in audits.collect()}
    assert {i: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for i, r in found.items()} == {
        1: (1, 0, 1, 1, 2, 10, "KKDR"), 2: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 0, 0, 0, 0, 0, "KK"),
    }
    left = sorted((str(r["conversation"]["conv_id"]), r["n"], r["part"], r["role"], r["text"]) for r in repaired_messages(ordered, audits).collect())
    assert left == [
        ("1", 1, 0, "system", "Be short."), ("1", 2, 0, "user", "Hi."), ("1", 4, 0, "assistant", "cut off"),
        ("3", 1, 0, "user", "Hello?"), ("3", 2, 0, "assistant", "Hello!"),
        ("None", 1, 0, "user", ""), ("None", 1, 1, "assistant", "Alone."),
    ]
    assert not conversation_audits(ordered_messages(messages.limit(0))).collect()
