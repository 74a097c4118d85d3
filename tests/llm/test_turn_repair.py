import hashlib
import heapq
import random
import re

from furrow.llm.turn_repair import plan_repairs, repair_report, repaired_turns, tables


def cheapest(turns):
    """The least cost, then the least edits, over all ways to repair; by trying them in that order.

    ``turns`` has (role, fault) with the faults fine, cut and bad.
    """
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        state = (at, roles[-1:])
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if (state, edits) in done:
            continue
        done.add((state, edits))
        new = [(2, "I", at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            new.append((3, "D", at + 1, ""))
            if fault != "bad":
                new += [(c + (fault == "cut"), e, at + 1, r) for c, e, r in [(0, "K", role), (2, "R", "u"), (2, "R", "a")]]
        for more, edit, then, role in new:
            if re.fullmatch("(s|s?(ua)*u?)", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, then, roles + role))


def test_equals_a_search_over_all_repairs():
    r = random.Random(2)
    faults = ["fine", "cut", "bad", "bad"]
    for n in [0, 1, 2, 3, 4, 5, 6, 7] * 40:
        kinds = bytes(r.choice([0, 4, 4, 8, 8, 12]) + r.choice([0, 0, 0, 1, 2, 3]) for _ in range(n))
        if kinds:
            cost, edits, written = tables().repair(kinds)
            want = cheapest([("suax"[k // 4], faults[k % 4]) for k in kinds])
            roles = "".join("suax"[k // 4] if w == "K" else w.lower() for k, t in zip(kinds, written) for w in t)
            assert (cost, edits, roles) == want


def test_conversations_of_all_kinds(spark):
    """Turns made up for the test: whole, damaged, odd and very long conversations."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 8, "user", "and then"), (2, None, None, None),
            (3, None, "tool", " \n"), (None, 1, "user", "Lost."),
            (5, 0, "assistant", "x\u00a0"), (5, 1, "assistant", "Y!\n")]
    rows += [(4, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Turn {i}.") for i in range(20001)]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS script", "2 AS digest")
    got = {x.conv_id: x for x in repair_report(talk.repartition(3)).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Why?", "assistant:So."))
    assert tuple(got[2]) == (2, 2, 1, 1, 1, 3, 9, "DKDR", sha("user:Hi.", "assistant:and then"))
    assert tuple(got[3]) == (3, 0, 1, 0, 0, 0, 3, "D", sha(""))
    assert tuple(got[5]) == (5, 0, 0, 0, 1, 1, 3, "RK", sha("user:x\u00a0", "assistant:Y!\n"))
    assert (got[4].cost, got[4].audit) == (2, "K" * 20001 + "I")
    assert set(got) == {1, 2, 3, 4, 5}
    turns = repaired_turns(talk, plan_repairs(talk)).where("conv_id = 4").orderBy("position").collect()
    assert [t.position for t in turns] == list(range(20002))
    assert tuple(turns[-1])[2:] == ("assistant", "")
    assert repair_report(talk.limit(0)).count() == 0
