import hashlib
import random
from collections import defaultdict

import pytest

from talentflow.llm import trie

TURNS = "conv_id long, turn int, role string, text string, path string, depth string"


def slow_tree(turns):
    """Every node from its list of members."""
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((-1 if turn is None else turn, role or "", text or ""))
    convs = {c: tuple(t[1:] for t in sorted(ts, key=lambda t: t[0])) for c, ts in convs.items()}
    members = defaultdict(list)
    for conv, steps in convs.items():
        for depth in range(len(steps) + 1):
            members[steps[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        ends = ",".join(str(c) for c in sorted(members[node]) if convs[c] == node)
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [rows[c] for c in children[node]]
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(below), sum(r[5] for r in below) or 1, own + sum(r[6] for r in below),
                      hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def chats(seed, number=150):
    """Made-up conversations that branch everywhere; some are equal or continue others."""
    pick = random.Random(seed)
    rows = []
    for conv in range(number):
        for turn in range(pick.choice([1, 2, 3, 5, 8])):
            rows.append((conv * 3, turn, ["user", "assistant"][turn % 2], "word " * pick.randint(1, 2), "x", "y"))
    return rows


@pytest.mark.parametrize("run", [2, 7, 20_000])
def test_tree_matches_member_lists_however_runs_are_cut(spark, run):
    rows = chats(run)
    branches = [trie.Branch(p, w, 1, c, ends=hashlib.sha256(str(c).encode()).hexdigest())
                for c, p, w in sorted(trie.conversation_paths(spark.createDataFrame(rows, TURNS)).collect(),
                                      key=lambda r: (r.path, r.conv_id))]
    distinct = []
    for branch in branches:
        if distinct and distinct[-1].path == branch.path:
            distinct[-1].add(branch)
        else:
            distinct.append(branch)
    nodes, level, named = [], distinct, False
    while True:
        whole = len(level) <= run or named and len(level) <= 2 * run
        parts = [level] if whole else [level[i:i + run] for i in range(0, len(level), run)]
        forests = [trie.Forest(part, whole, named) for part in parts]
        nodes += [n for f in forests for n in f.nodes]
        if whole:
            break
        merged = {}
        for branch in sorted((b for f in forests for b in f.unfinished), key=lambda b: b.path):
            if branch.path in merged:
                merged[branch.path].add(branch)
            else:
                merged[branch.path] = branch
        if len(merged) == len(level):
            run = len(merged)
        level, named = list(merged.values()), True
    low = {n["at"]: n["conv_id"] for n in nodes if n["at"] is not None}
    found = sorted(((n["conv_id"], n["depth"], low[n["under"]] if n["under"] is not None else n["parent_conv_id"],
                     n["n_convs"], n["n_children"], n["n_leaves"], n["saved_tokens"]) for n in nodes), key=str)
    assert found == sorted((r[:7] for r in slow_tree(rows)), key=str)


def test_prefix_tree_matches_member_lists(spark):
    rows = chats(1) + [(500, None, None, None, "x", "y"), (500, 3, "user", "", "x", "y"), (None, 1, "user", "a", "", ""),
                       (501, 0, "", "", "x", "y")] + [(c, 0, "user", "the same", "x", "y") for c in range(1000, 3500)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    found = trie.prefix_tree(trie.conversation_paths(turns)).collect()
    assert sorted(map(tuple, found), key=str) == slow_tree(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(4, "", []), (2, "", [])], "conv_id long, path string, words array<int>")
    (root,) = trie.prefix_tree(paths).collect()
    assert tuple(root)[:7] == (2, 0, None, 2, 0, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
    assert trie.prefix_tree(paths.where("false")).count() == 0
