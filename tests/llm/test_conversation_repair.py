"""Chat turns in these tests are made up, their faults included."""

import hashlib
import itertools
import random
import re

from ravelin.llm.conversation_repair import Conversation, EditStrings, repair_conversations

TURN = "conv_id long, turn long, role string, text string"
BLANK = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """Cheapest edits by trying every string of edits, with up to two inserted turns at any place."""
    best, seen, faults = None, set(), []
    for role, text in rows:
        end = text.strip(BLANK)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(edits, inserts[1:]))
            cost = 5 * sum(inserts) + sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (f == "truncated" and e != "D") for e, f in zip(edits, faults))
            if best and (cost, audit) >= best[:2]:
                continue
            out, left = [], iter(rows)
            for edit in audit:
                role, text = ("", "") if edit == "I" else next(left)
                if edit in "IR":
                    role = "assistant" if out and out[-1][0][:1] == "u" else "user"
                if edit != "D":
                    out.append((role, text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(), out
    return best


def test_repair_is_the_cheapest_of_all_edits():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Well", " ", "Why?", "So it is.\n"]
    for _ in range(250):
        rows = [(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", "x."])) for _ in range(rng.randint(0, 4))]
        conversation = Conversation(keep_messages=True)
        for turn, row in enumerate(rows):
            conversation.add(turn, *row)
        *_, cost, audit, digest, messages = conversation.result()
        assert (cost, audit, digest, [(m["role"], m["text"]) for m in messages]) == plain_repair(rows), rows


def test_strings_compare_as_text_even_when_hashes_collide():
    rng = random.Random(3)
    for modulus in ((1 << 61) - 1, 3):
        strings = EditStrings(modulus)
        nodes = {"": 0}
        for _ in range(400):
            start = rng.choice(list(nodes))
            text = start + rng.choice("DIKR")
            nodes.setdefault(text, None)
            if nodes[text] is None:
                nodes[text] = strings.add(nodes[start], text[-1])
        for x, y in (rng.choices(list(nodes), k=2) for _ in range(2000)):
            assert strings.before(nodes[x], nodes[y]) == (x < y)


def test_long_conversation_of_one_role():
    conversation = Conversation()
    for turn in range(20_000):
        conversation.add(turn, "user", f"Question {turn}?")
    *_, illegal, cost, audit, _ = conversation.result()
    assert (illegal, cost, audit) == (19_999, 10_000, "KR" * 10_000)


def test_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, None, None, None),
        (3, None, None, "Who?"), (3, 4, "user", None), (3, 9, "assistant", "é" * 100_000 + "."),
        (None, 1, "user", "Hm"),
    ]
    out = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURN).selectExpr("*", "'x' as audit")).collect()}
    assert len(out) == 4
    assert out[1][1:8] == (1, 0, 1, 0, 1, 2, "KKKD") and [m.role for m in out[1].messages] == ["system", "user", "assistant"]
    assert out[2][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest(), [])
    assert out[3][1:8] == (4, 1, 0, 0, 1, 3, "RDK") and len(out[3].messages[1].text) == 100_001
    assert out[None][1:8] == (0, 0, 0, 1, 0, 2, "D")
    assert repair_conversations(spark.createDataFrame([], TURN)).count() == 0


def test_hash_without_messages_is_the_same(spark):
    rows = [(i % 7, i, ["user", "assistant"][i % 3 % 2], f"Line {i % 11}.") for i in range(100)]
    turns = spark.createDataFrame(rows, TURN)
    light = repair_conversations(turns, keep_messages=False)
    assert sorted(light.collect()) == sorted(repair_conversations(turns).drop("messages").collect())
