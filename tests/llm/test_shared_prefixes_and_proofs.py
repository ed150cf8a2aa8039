"""Prefix trie, benchmark passages and dataset manifest against plain versions, on small made-up rows."""

import random
import re
import string
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from aisle.llm import decontamination, manifest, prefix_trie

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(*texts):
    return sha256("".join(texts).encode()).hexdigest()


# Prefix trie ------------------------------------------------------------------

def trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    paths = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].decode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((
        min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
        sha(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))),
    ) for node, convs in members.items())


@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns: shared openings, copies, null fields, repeated turn numbers and one very long chat."""
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hé", "", None]) if turn else "opening" if conv % 3 else "hi"))
    rows += [(400, k, "user", f"t{k}") for k in range(700)]
    return [*rows, rows[0], rows[0], (5, None, "user", "first"), (5, 1, "user", "tie"), (None, 1, "user", "nobody")]


@pytest.mark.parametrize("shard_nodes", [prefix_trie.SHARD_NODES, 16])
def test_trie_counts_match_plain_prefixes(spark, chats, monkeypatch, shard_nodes):
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", shard_nodes)
    frame = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string").repartition(3)
    found = prefix_trie.prefix_trie(prefix_trie.numbered_turns(frame)).collect()
    assert sorted(map(tuple, found)) == trie(chats)


def test_trie_of_conversations_without_turns(spark):
    turns = prefix_trie.numbered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    members = spark.createDataFrame([(7,), (12,), (None,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie.prefix_trie(turns, members).collect()] == [(7, 0, None, 2, 0, 1, 0, sha("7,12"))]
    assert prefix_trie.prefix_trie(turns).count() == 0


def test_slots_are_gapless_and_foreign_digests_are_not_found():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()


# Benchmark passages -----------------------------------------------------------

def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def overlaps(documents, items, window):
    passages = defaultdict(set)
    for item, text in items:
        own = words(text)
        length = min(window, len(own))
        for k in range(len(own) - length + 1 if own else 0):
            passages[tuple(own[k : k + length])].add(item)
    out = []
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for length in {len(p) for p in passages}:
            for k in range(len(own) - length + 1):
                if own[k : k + length] and tuple(own[k : k + length]) in passages:
                    found |= passages[tuple(own[k : k + length])]
                    hit |= set(range(k, k + length))
        out.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [10, 5])
def test_every_shared_passage_is_found(spark, window):
    rng = random.Random(5)
    items = [(k, " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 40)))) for k in range(12)]
    items += [(100, "Ünique ONE"), (101, "ünique one"), (102, None), (103, "?!"), (None, "nameless item"), items[0]]
    documents = [(None, None), (0, ""), (1, " -- "), (2, "ÜNIQUE one"), (3, "Ünique, One; nameless/ITEM"), (4, "x " * 3000 + items[1][1])]
    for k in range(60):
        text = items[k % 12][1].split()
        cut = rng.randrange(len(text))
        documents.append((10 + k, "\n".join([rng.choice("abcxyz") for _ in range(8)] + text[cut:] + ["END"])))
    documents += documents[-2:]
    frame = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, words string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_documents(frame, benchmark, window).collect()
    assert sorted(map(tuple, found), key=str) == overlaps(documents, items, window)


def test_an_empty_benchmark_finds_nothing(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated_documents(documents, nothing).collect()] == [(1, 3, 0, [], False)]
    assert decontamination.contaminated_documents(documents.limit(0), nothing).count() == 0


# Manifest -----------------------------------------------------------------------

def tree(level):
    paths, place = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, path in enumerate(paths):
            k = place[leaf]
            path.append((level[k - k % 8 : k], level[k + 1 : k - k % 8 + 8]))
            place[leaf] = k // 8
        level = [sha(*level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0], paths


def proofs(rows):
    def leaf(row, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    langs = defaultdict(list)
    for row in rows:
        langs[row[2]].append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, row[5])))
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([r[2] for r in sorted(langs[lang])]) for lang in order]
    root, tops = tree([t[0] for t in trees])
    out = []
    for lang, (subroot, paths), top in zip(order, trees, tops, strict=True):
        for (known, doc, digest, folded), path in zip(sorted(langs[lang]), paths, strict=True):
            for before, after in path + top:
                folded = sha(*before, folded, *after)
            beside = [d for before, after in path + top for d in before + after]
            out.append((doc if known else None, digest, subroot, root, sha(*beside), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("superblock", [8, 64, manifest.SUPERBLOCK])
def test_proofs_match_a_plain_tree_and_show_changed_texts(spark, superblock):
    big = 2**60 + 1
    rows = [(k, "s", ["en", "en", "en", "fr", None, "é", "z"][k % 7], k, f"Text {k}", f"text {k}" if k % 5 == 0 else f"Text {k}") for k in range(900)]
    rows += [(big, None, "en", None, None, None), (None, None, "en", 3, "", ""), (1000, "s", "one", 1, "Ä", "ä"), (3, "s", "fr", 3, "other", "other")]
    rows += rows[:2]
    schema = "doc_id long, source string, lang string, n_chars long, text string, later string"
    found = manifest.prove_rows(spark.createDataFrame(rows, schema).repartition(3), "later", superblock).collect()
    assert sorted(map(tuple, found), key=str) == proofs(rows)


def test_manifest_of_one_row_and_of_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = spark.createDataFrame([(1, None, "en", 1, "a")], schema)
    row = manifest.prove_rows(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha("")
    assert manifest.prove_rows(one.limit(0)).count() == 0
