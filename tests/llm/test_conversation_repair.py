"""Conversation repair against all possible edits of short conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from tillsight.llm import conversation_repair
from tillsight.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns, most_inserts=3):
    """The cheapest repair, by trying every edit of every turn."""
    best = None
    options = [[("D", "")] if fault in ("blank", "duplicate") else [("D", ""), ("K", initial), ("R", "u"), ("R", "a")] for initial, fault in turns]
    inserts = ["", "u", "a", "ua", "au"][: most_inserts + 2]
    for edits in product(*options):
        for gaps in product(inserts, repeat=len(turns) + 1):
            if sum(map(len, gaps)) > most_inserts:
                continue
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), 2 * len(gaps[0])
            for (edit, role), gap, (_, fault) in zip(edits, gaps[1:], turns):
                roles, audit = roles + role + gap, audit + edit + "I" * len(gap)
                cost += {"D": 3, "K": 0, "R": 2}[edit] + 2 * len(gap) + (edit != "D" and fault == "truncated")
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_search_finds_the_cheapest_edits():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suuaa "), rng.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(turns) == all_repairs(turns), turns


def test_long_conversations_are_searched_in_steps():
    turns = [("suuaa "[i * i % 6], ["", "truncated", "blank"][i * 7 % 3]) for i in range(2_000)]
    cost, edits = cheapest_edits(turns)
    assert cost > 0 and len(edits.replace("I", "")) == len(turns)


# conversations made up for the test
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!"), (5, "user", "And"), (6, "assistant", "Yes.")],
    2: [(0, "user", "One."), (0, "user", "One."), (1, "user", "Two."), (3, "assistant", " \t")],
    3: [(None, "assistant", "Early."), (4, None, "Who?"), (4, "tool", "42."), (7, "system", None)],
    None: [(0, "user", "No id."), (1, "assistant", "None.")],
}


def plain_repair(turns):
    """The repaired ``role:text`` lines, from the audit of the whole conversation."""
    seen, marked = set(), []
    for _, role, text in turns:
        core = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append(((role or " ")[0], fault))
    cost, audit = cheapest_edits(marked)
    lines, rest, last = [], iter(turns), ""
    for edit in audit:
        turn = next(rest) if edit != "I" else (0, "", "")
        if edit != "D":
            role = turn[1] if edit == "K" else "assistant" if last == "user" else "user"
            lines.append(f"{role}:{turn[2]}")
            last = role
    return marked, cost, audit, lines


@pytest.mark.parametrize("stretch", [2, 1024])
def test_report_and_repaired_turns(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    talks = dict(TALKS)
    rng = random.Random(stretch)
    talks[9] = [(i, rng.choice(["user", "assistant", "system"]), rng.choice(["Go.", "Stop", "", f"Say {i}!"])) for i in range(60)]
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    known = spark.createDataFrame([(conv,) for conv in [*talks, 77]], "conv_id long")
    report = {row["conv_id"]: row for row in repair_report(turns, known).collect()}

    assert set(report) == {*talks, 77}
    for conv, held in talks.items():
        marked, cost, audit, lines = plain_repair(held)
        row = report[conv]
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(fault == f for _, fault in marked) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    assert [report[conv]["gaps"] for conv in (1, 2, 3, None)] == [2, 1, 2, 0]
    assert tuple(report[77]) == (77, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(empty)
    assert report.count() == repaired.count() == 0
