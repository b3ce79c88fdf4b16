"""The trie equals one built node by node. All conversations are made up for the test."""

import collections
import hashlib
import random

from eventide.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain(chats):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    turns_of = {c: [(r or "", t or "") for r, t in turns or []] for c, turns in chats if c is not None}
    for c, turns in turns_of.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def subtree(node):
        below = [subtree(x) for x in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    out = []
    for node, ids in list(members.items()):
        ends = sorted(c for c in ids if len(turns_of[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *subtree(node),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_a_trie_built_node_by_node(spark):
    pick = random.Random(4)
    turn = lambda: (pick.choice(["user", "assistant", None]), pick.choice(["a", "b c", "", None, "ü  x\ny"]))
    trunk = [turn() for _ in range(40)]
    chats = [(i, trunk[:pick.randint(0, 40)] + [turn() for _ in range(pick.randint(0, 4))]) for i in range(3, 200)]
    chats += [(500 + i, trunk[:8]) for i in range(30)] + [(600, []), (601, None), (None, trunk[:3]), (-2, trunk[:16]), (9**15, trunk)]
    pick.shuffle(chats)
    got = prefix_trie(spark.createDataFrame([(*c, 0) for c in chats], SCHEMA).repartition(5)).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(chats)


def test_small_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(spark.createDataFrame([(4, [], 0)], SCHEMA)).collect()] == [(4, 0, None, 1, 0, 1, 0)]
