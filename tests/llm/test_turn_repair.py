"""Conversation repair against a search of all edits, on turns that the tests make up."""

import hashlib
import random
import re

from feedworks.llm import turn_repair

LEGAL = re.compile("(s?(ua)+)?")


def best_by_force(rows):
    """The cheapest (cost, letters), with at most two insertions in a row."""
    best = None

    def search(i, initials, letters, cost, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and LEGAL.fullmatch(initials):
            best = min(best or (cost, letters), (cost, letters))
        if inserted < 2:
            for new in "ua":
                search(i, initials + new, letters + "I", cost + 3, inserted + 1)
        if i < len(rows):
            initial, fault = rows[i]
            more = 3 if fault == "truncated" else 0
            search(i + 1, initials, letters + "D", cost + 4, 0)
            if fault not in ("blank", "duplicate"):
                search(i + 1, initials + (initial or "?"), letters + "K", cost + more, 0)
                for new in "ua":
                    search(i + 1, initials + new, letters + "R", cost + 3 + more, 0)

    search(0, "", "", 0, 0)
    return best


def test_cheapest_edits_equal_a_search_of_all():
    rnd = random.Random(2)
    for _ in range(200):
        rows = [(rnd.choice("suauat"), rnd.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(rnd.randint(0, 4))]
        assert turn_repair.cheapest_edits(rows) == best_by_force(rows)


def test_long_conversations_are_repaired():
    rows = [("u", ""), ("a", "")] * 20_000
    assert turn_repair.cheapest_edits(rows) == (0, "K" * 40_000)
    assert turn_repair.cheapest_edits([*rows[:9], *rows[10:]])[0] == 3


def test_report_of_damaged_conversations(spark):
    turns = [
        (1, 0, "user", "Made up question?"),
        (1, 3, "assistant", "Made up answer"),
        (1, 3, "assistant", "Made up answer"),
        (1, None, "system", "Be brief."),
        (2, 5, None, None),
        (2, None, "user", " \n"),
        (None, 1, "user", "No id."),
    ]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], "conv_id long, turn long, role string, text string, present string, gaps string")
    known = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(table, known).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    first = "system:Be brief.\nuser:Made up question?\nassistant:Made up answer"
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKKD", digest(first)),
        2: (0, 2, 0, 0, 1, 8, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:No id.\nassistant:")),
    }
    assert turn_repair.repair_report(table.limit(0), known.limit(0)).count() == 0
