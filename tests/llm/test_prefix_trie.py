"""The prefix trie of small conversations made up for these tests, compared with tuples of turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from sluice.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth string, node0 string"
FORKS = "conv_id bigint, base_id bigint, head int"


def plain_nodes(turns, forks):
    stored = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [turn[2:] for turn in sorted(own)] for conv, own in stored.items()}
    whole = {conv: tuple(stored.get(base, [])[:head] + stored.get(conv, [])[head:]) for conv, base, head in forks}
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
        ends = ",".join(str(conv) for conv in members[node] if len(whole[conv]) == len(node))
        above = members[node[:-1]][0] if node else None
        key = (members[node][0], len(node))
        out[key] = (above, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def check(spark, turns, forks):
    rows = spark.createDataFrame([(*turn, "", "") for turn in turns], TURNS)
    got = prefix_trie.prefix_nodes(rows, spark.createDataFrame(forks, FORKS)).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_nodes(turns, forks)


def test_forks_of_odd_conversations(spark):
    rng = random.Random(3)
    turns = [(conv, turn, rng.choice(["user", "bot", None]), rng.choice(["yes", "no  no", "", None])) for conv in range(40) for turn in range(rng.randint(1, 7))]
    turns += [(50, None, "user", "null turn"), (50, 0, "user", "first"), (50, 0, "user", "first"), (51, 3, "bot", "long " * 50_000)]
    forks = [(conv, conv - conv % 5, conv % 4) for conv in range(40)] + [(50, 50, 2), (51, 999, 1), (52, 0, 9), (53, 0, 0), (54, 998, 2)]
    check(spark, turns, forks)


def test_one_conversation_in_several_tasks(spark):
    # It has most of all turns, and two others continue its beginning.
    turns = [(7, turn, "user", f"turn {turn % 3}") for turn in range(3000)] + [(conv, turn, "user", "own") for conv in (1, 8, 9) for turn in range(4)]
    stored = prefix_trie._stored_prefixes(spark.createDataFrame([(*turn, "", "") for turn in turns], TURNS), 0)
    assert sorted(r.place for r in stored.where("conv_id = 7").collect()) == list(range(1, 3001))
    check(spark, turns, [(1, 1, 0), (7, 7, 1), (8, 7, 2), (9, 7, 3)])


@pytest.mark.parametrize("turns", [[], [(None, 0, "user", "no id")]])
def test_nothing_to_place(spark, turns):
    check(spark, turns, [])


def test_conversations_without_turns_end_at_the_root(spark):
    check(spark, [], [(3, 3, 0), (4, 3, 1)])
