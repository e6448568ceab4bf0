"""Chat formatting against a search through all repairs.  All turns are made up for the tests."""

import collections
import itertools
import random
import re

import pytest

from sellerlake.llm import chat

SCHEMA = "conv_id bigint, turn int, role string, text string, chat string, cost int, part int, conv string, n int"
LEGAL = re.compile("(s?u(au)*a?|s)")


def row(conv, turn, role, text):
    return (conv, turn, role, text, "extra", 7, 7, "extra", 7)


def legal_chats(length):
    """All legal role sequences of up to ``length`` turns."""
    for n in range(1, length + 1):
        for roles in itertools.product("sua", repeat=n):
            if LEGAL.fullmatch("".join(roles)):
                yield [{"s": "system", "u": "user", "a": "assistant"}[r] for r in roles]


def least_cost(roles):
    """The cheapest way to spread turns over any legal sequence: turns keep their order, and one behind another merges."""
    best = None
    for target in legal_chats(2 * len(roles)):
        for places in itertools.combinations_with_replacement(range(len(target)), len(roles)):
            gaps = [b - a for a, b in zip((-1, *places), places)]
            if max(gaps) > 2 or places[-1] != len(target) - 1:
                continue  # no more than one empty turn before each, and none at the end
            cost = sum(1 if gap == 0 else 3 * (gap - 1) for gap in gaps)
            cost += sum(2 for role, at in zip(roles, places) if role != target[at])
            best = cost if best is None else min(best, cost)
    return best


def test_repairs_are_the_cheapest():
    for n in range(1, 4):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            assert chat.repair(list(roles))[0] == least_cost(roles), roles


def test_turns_in_order_stay_and_others_are_mended():
    assert chat.render([("system", "s"), ("user", "a"), ("assistant", "b")]) == (
        0, "<|system|>\ns\n<|user|>\na\n<|assistant|>\nb\n")
    assert chat.render([("user", "a"), ("user", "b")]) == (1, "<|user|>\na\nb\n")
    assert chat.render([("tool", "a")])[0] == 2


@pytest.fixture(scope="module")
def talks():
    r = random.Random(5)
    roles = ["user", "assistant", " User ", "system", None, "tool"]
    rows = [row(c, t, r.choice(roles), f"{c}.{t}") for c in range(40) for t in range(r.randint(1, 12))]
    rows += [row(100, t, r.choice(roles), f"long {t}") for t in range(900)]
    rows += [row(101, 1, "user", "again")] * 300 + [row(None, None, None, None)] * 9
    rows += [row(102, None, "user", ""), row(102, 0, "user", None)]
    return rows


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("long", [5, 200, 5000])
def test_every_turn_is_written_once_at_the_least_cost(spark, many_partitions, talks, long):
    found = collections.defaultdict(list)
    for r in chat.format_chats(spark.createDataFrame(talks, SCHEMA).repartition(4), long).collect():
        found[r.conv_id].append((r.part, r.cost, r.chat))
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in talks:
        turns[conv].append((-1 if turn is None else turn, role.strip().lower() if role else None, text or ""))
    assert found.keys() == turns.keys()
    for conv, said in turns.items():
        said.sort(key=lambda t: t[0])
        parts = sorted(found[conv])
        assert [p for p, *_ in parts] == list(range(len(parts)))
        assert {cost for _, cost, _ in parts} == {chat.repair([role for _, role, _ in said])[0]}
        whole = "".join(text for *_, text in parts)
        assert LEGAL.fullmatch("".join(role[0] for role in re.findall(r"<\|(\w+)\|>", whole)))
        lines = [line for line in whole.split("\n") if line and not line.startswith("<|")]
        assert lines == [text for *_, text in said if text]
    if long == 5:
        assert len(found[100]) > 1


def test_no_turns(spark):
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
