"""Passage removal, the conversation trie and the dataset manifest against plain Python on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockmart.llm import merkle
from dockmart.llm.merkle import leaf_digest, merkle_manifest
from dockmart.llm.prefix_trie import conversation_trie
from dockmart.llm.repeated_passages import drop_repeated_passages


def without_repeats(texts, window):
    """Every word outside windows that start at two places, for all texts."""
    words = [(text or "").encode().split() for text in texts]
    places = Counter(tuple(x[k:k + window]) for x in words for k in range(len(x) - window + 1))
    kept = []
    for x in words:
        gone = {k + j for k in range(len(x) - window + 1) if places[tuple(x[k:k + window])] > 1 for j in range(window)}
        kept.append(b" ".join(word for k, word in enumerate(x) if k not in gone).decode())
    return kept


@pytest.mark.parametrize("many", [1, 4000])
def test_repeated_passages_are_cut_out(documents, odd_rows, many):
    source = random.Random(11)
    shared = [source.choices("abcdefgh", k=k) for k in (9, 12, 12, 40)]
    pairs = [(100 + k, "\n".join(" ".join([*source.choices("abcdefghijklmnop", k=source.randint(0, 30)), *source.choice(shared)]) for _ in range(3)))
             for k in range(60)] + [*odd_rows, (300, "same same same " * 40), (300, "another text with the same id")]
    found = drop_repeated_passages(documents(pairs), window=12, shard_passages=20, many=many).collect()
    want = [(doc_id, text) for (doc_id, _), text in zip(pairs, without_repeats([text for _, text in pairs], 12), strict=True)]
    assert Counter((r.doc_id, r.text) for r in found) == Counter(want)
    assert all(r.n_words - r.n_removed == len(r.text.encode().split()) for r in found)
    assert drop_repeated_passages(documents([])).count() == 0


def plain_trie(turns):
    members = defaultdict(list)
    for conv_id, path in turns.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    rows = []
    for node, convs in members.items():
        inside = [x for x in members if x[:len(node)] == node]
        children = [x for x in inside if len(x) == len(node) + 1]
        leaves = sum(1 for x in inside if not any(y[:len(x)] == x and len(y) > len(x) for y in inside))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in inside if x)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [7, 100_000])
def test_trie_nodes_match_all_prefixes(spark, shard_turns):
    # The turns are made up for the test.
    source = random.Random(4)
    turns = {k: [(source.choice(["user", "", "system"]), source.choice(["hi", "hi there", "", "a b c"])) for _ in range(source.randint(0, 5))] for k in range(50)}
    turns |= {k: [("user", "copy of one"), ("bot", "long " * 9)] for k in range(60, 90)} | {95: [("u", f"w{k % 3}") for k in range(70)], 96: [("u", f"w{k % 3}") for k in range(55)]}
    rows = [(conv_id, None if k == 0 else k, role or None, text or None, 1) for conv_id, path in turns.items() for k, (role, text) in enumerate(path)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(k,) for k in turns], "conv_id long")
    found = conversation_trie(frame, ids, shard_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(turns)
    assert conversation_trie(frame.limit(0)).count() == 0


def test_manifest_proves_rows_and_finds_changed_ones(spark):
    rows = [(k, None if k % 5 == 0 else "web", [None, "en", "fr", "ü"][k % 4 if k < 30 else 1], None if k % 7 == 0 else k, "été" * (k % 3)) for k in range(45)]
    rows += [(None, None, None, None, None), (7, "web", "en", 1, "twice"), (7, "web", "en", 1, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").withColumn("position", F.lit("x")).repartition(4)
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text"))
    found = merkle_manifest(docs, found=F.when(F.col("doc_id") % 3 == 0, changed), height=2).collect()

    def digest(text):
        return sha256(text.encode()).hexdigest()

    def root(nodes):
        while len(nodes) > 1:
            nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
        return nodes[0]

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups[row[2]].append(digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    whole = root([root(groups[x]) for x in names])
    assert Counter(r.leaf for r in found) == Counter(x for leaves in groups.values() for x in leaves)
    numbers = {r[0]: r[3] for r in rows}
    for r in found:
        assert r.root == whole and merkle.fold(r.leaf, r.proof) == whole
        assert r.verified == (r.doc_id is None or r.doc_id % 3 != 0 or numbers[r.doc_id] is None) == (r.folded_root == whole)
    assert merkle_manifest(docs.limit(0)).count() == 0
