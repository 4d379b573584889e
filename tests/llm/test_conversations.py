import hashlib
import itertools
import random
from functools import cache

from larder.llm import conversations


@cache
def by_hand(symbols, said="", inserted=0):
    """The least cost and the first of the cheapest edits, by trying all of them."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}[said]
    ways = [(0, "")] if not symbols and said in ("", "a") else []
    add = lambda cost, edit, rest: ways.append((cost + rest[0], edit + rest[1]))
    if symbols:
        add(4, "D", by_hand(symbols[1:], said))
        if symbols[0]:
            role, cut_off = divmod(symbols[0] - 1, 2)
            if "sua?"[role] in follows:
                add(3 * cut_off, "K", by_hand(symbols[1:], "sua?"[role]))
            add(3 + 3 * cut_off, "R", by_hand(symbols[1:], follows[-1]))
    if inserted < 3:
        add(3, "I", by_hand(symbols, follows[-1], inserted + 1))
    return min(ways, default=(10**6, "~"))


def test_cheapest_edits_equal_all_edits():
    rng = random.Random(4)
    strings = [s for n in range(4) for s in itertools.product(range(9), repeat=n)]
    strings += [tuple(rng.choice([0, 1, 3, 3, 3, 4, 5, 5, 5, 6, 7, 8]) for _ in range(rng.randrange(4, 40))) for _ in range(1500)]
    for symbols in strings:
        assert conversations.cheapest_edits(bytes(symbols)) == by_hand(symbols), symbols


def test_a_long_conversation():
    assert conversations.cheapest_edits(b"\x03\x05" * 50_000) == (0, "K" * 100_000)


def repaired(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string").repartition(3)
    return {r.conv_id: r for r in conversations.repaired_conversations(table).collect()}


def test_repairs(spark):
    # made-up turns
    got = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three"), (2, 4, "assistant", "Three"),
        (3, 0, "user", " \t"), (3, None, None, "What?"), (3, 1, "assistant", None),
        (None, 0, "assistant", "Yes."),
    ])
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hello?\nassistant:Hello."))
    # an inserted turn costs 3, a cut-off one that stays 3, and a repeated one has to go for 4
    assert tuple(got[2])[1:] == (2, 0, 1, 1, 2, 10, "KIKKD", digest("user:One.\nassistant:\nuser:Two.\nassistant:Three"))
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 12, "DDD", digest(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Yes."))


def test_no_rows(spark):
    assert repaired(spark, []) == {}
