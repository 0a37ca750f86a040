"""Conversation repair against trying every edit, on small rows made up for the tests."""

import hashlib
import itertools
import random
import re

from batchlens.llm import dialogue_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """Cost, letters and roles of the best repair, by trying all edits with up to two insertions in each gap."""
    gaps = [""] + ["".join(p) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    paths = {("", ""): 0}  # letters and role initials so far: cost
    for code in [*turns, None]:
        found = {}
        for (letters, roles), cost in paths.items():
            for new in gaps:
                before, spent = roles + new, cost + 3 * len(new)
                after = letters + "I" * len(new)
                if code is None:
                    ways = [("", "", 0)]
                else:
                    late = 3 * code.isupper()
                    ways = [("D", "", 4)]
                    if code != "-":
                        ways += [("K", code.lower(), late), ("R", "u", 3 + late), ("R", "a", 3 + late)]
                for letter, role, more in ways:
                    if re.fullmatch(r"(s?(ua)*u?)?", before + role):
                        key = (after + letter, before + role)
                        found[key] = min(found.get(key, 999), spent + more)
        paths = found
    return min((cost, letters) for (letters, roles), cost in paths.items() if SOUND.fullmatch(roles))


def test_cheapest_edits_match_trying_them_all():
    pick = random.Random(1)
    for _ in range(150):
        turns = "".join(pick.choice("suaSUAx-ua") for _ in range(pick.randrange(6)))
        assert repair.cheapest_edits(turns) == every_repair(turns), turns


def test_long_conversations_cost_what_their_parts_allow():
    assert repair.cheapest_edits("ua" * 20_000) == (0, "K" * 40_000)
    cost, letters = repair.cheapest_edits("s" + "uua-" * 5_000)
    assert len(letters) - letters.count("I") == 20_001 and cost == 5_000 * (3 + 4)


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_conversations_are_repaired_turn_by_turn(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 2, "user", "Hello."), (1, 5, "user", "Why?"), (1, 6, "assistant", "Because"),
            (2, 0, "user", " \n"), (2, 0, "user", " \n"), (3, None, None, "Lost."), (3, None, "user", None), (None, 4, "assistant", "Nobody asked.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: r for r in repair.conversation_repairs(table, known).collect()}
    assert len(found) == 5
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 7, "KKDKK")
    assert one.repaired_sha256 == digest("user:Hello.", "assistant:Hi!", "user:Why?", "assistant:Because")
    assert (found[2].blank, found[2].duplicate, found[2].cost, found[2].audit, found[2].repaired_sha256) == (2, 0, 8, "DD", digest())
    assert (found[3].gaps, found[3].cost, found[3].audit) == (0, 8, "DD")
    assert found[None].audit == "D" or found[None].cost == 3
    assert (found[4].cost, found[4].audit, found[4].repaired_sha256) == (0, "", digest())
    edits = repair.apply_repairs(table, repair.find_repairs(table)).where("conv_id = 1").collect()
    assert [(r.edit, r.role, r.text) for r in edits[2:4]] == [("D", None, None), ("K", "user", "Why?")]
    assert repair.conversation_repairs(table.where("false")).count() == 0
