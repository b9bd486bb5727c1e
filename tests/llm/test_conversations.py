import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from shoppulse.llm.conversations import EditTables, checked_conversations, conversation_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
GOOD = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """Cheapest edits by trying all: turns are (initial, must go, breaks off)."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(gone and e != "D" for (_, gone, _), e in zip(turns, edits)):
            continue
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost = 3 * sum(inserts) + sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (cut and e != "D")
                                          for (_, _, cut), e in zip(turns, edits))
            audit = "".join("I" * n + e for n, e in itertools.zip_longest(inserts, edits, fillvalue=""))
            if best and (cost, audit) >= best:
                continue
            roles = [t[0] if e == "K" else "?" for t, e in zip(turns, edits)]
            slots = "".join("?" * n + ("" if e == "D" else r) for n, e, r in
                            itertools.zip_longest(inserts, edits, roles, fillvalue=""))
            options = itertools.product(*["ua" if c == "?" else c for c in slots])
            if any(GOOD.fullmatch("".join(o)) for o in options):
                best = cost, audit
    return best


def test_cheapest_edits_equal_brute_force():
    pick = random.Random(7)
    pairs = ("ua", "au", "-u", chr(0x4E00) * 2, "Ua", "sx")
    plain, shared = EditTables(), EditTables(pairs)
    for length in (0, 1, 2, 3, 4):
        for _ in range(40 if length < 4 else 8):
            turns = "".join(pick.choices("suaxSUAX-", k=length))
            expected = brute_force([(t.lower(), t == "-", t.isupper()) for t in turns])
            assert plain.cheapest(turns) == shared.cheapest(turns) == expected
    long = "".join(pick.choices("suaxSUAX-", k=20_000))
    assert plain.cheapest(long) == shared.cheapest(long)


def by_hand(rows):
    """Counts, edits and hash of one conversation by plain loops."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, turns, count = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        turns.append((role[:1] if role[:1] in tuple("sua") else "x", fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [t[0] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = brute_force(turns)
    lines, left = [], iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            needed = "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role if edit == 'K' else needed}:{text}")
    return (gaps, *count.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_equal_plain_loops(spark):
    # made-up turns, some of them damaged on purpose
    pick = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hi.", "Why?", "so", " \n", "", None, "é!  ", "end.\x0b"]
    chats = {k: [(n, pick.choice(roles), pick.choice(texts)) for n in sorted(pick.sample(range(9), pick.randrange(1, 4)))]
             for k in [*range(120), None]}
    chats[3] = [(None, "user", "Hi."), *chats[3][:2]]
    chats[4] = [(2, "user", "Hi."), (2, "user", "Hi."), (3, "assistant", "Ho.")]
    rows = [(k, *turn) for k, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as mark", "1 as place", "true as present", "'y' as turns")
    found = {r[0]: tuple(r)[1:] for r in checked_conversations(table.repartition(4)).collect()}
    assert found == {k: by_hand(turns) for k, turns in chats.items()}


def test_conversations_without_turns_and_empty_table(spark):
    rows = spark.createDataFrame([(1, None, None, None), (2, 0, "user", "Hi.")], SCHEMA)
    found = {r.conv_id: r for r in checked_conversations(rows, present=F.col("role").isNotNull()).collect()}
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found[2].audit == "KI"
    assert checked_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_long_conversation_with_text_ids(spark):
    turns = spark.range(30_000).selectExpr("'only' as chat", "id as n", "if(id % 2 = 0, 'user', 'assistant') as who",
                                           "if(id = 7, 'breaks off', concat('Line ', id, '.')) as said")
    columns = ("chat", "n", "who", "said")
    repairs = conversation_repairs(turns, columns)
    assert repairs.select("cost", F.length("audit"), "truncated").first() == (3, 30_000, 1)
    repaired = repaired_turns(turns, repairs, columns)
    assert repaired.agg(F.count("*"), F.max("place"), F.count_distinct("text")).first() == (30_000, 29_999, 30_000)
