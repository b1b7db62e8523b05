"""Near-duplicate operators against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dockmart.llm.components import connected_components
from dockmart.llm.line_dedup import drop_repeated_lines
from dockmart.llm.simhash import block_masks, fingerprint, keep_one_of_each, near_duplicates, spare_blocks
from dockmart.llm.vectors import near_duplicate_vectors


def groups_of(nodes, linked):
    """Smallest member of each node's group, by repeated relabelling."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if word]
    runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("spare", [2, 3, 4])
def test_any_close_fingerprints_share_a_mask(spare):
    source = random.Random(3)
    for _ in range(500):
        a = source.getrandbits(64)
        b = a
        for bit in source.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & (mask % (1 << 64)) == b & (mask % (1 << 64)) for mask in block_masks(4, spare))


def test_masks_grow_with_the_number_of_fingerprints():
    assert [spare_blocks(rows, 4) for rows in (0, 10**6, 10**9, 10**12)] == [2, 2, 3, 5]


@pytest.mark.parametrize("block_rows", [2, 1024])
def test_simhash_groups_match_all_pairs(documents, odd_rows, block_rows):
    source = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    base = [source.choices(words, k=400) for _ in range(6)]
    pairs = list(odd_rows)
    for k in range(90):
        text = list(base[k % 6])
        for _ in range(k % 4):
            text[source.randrange(400)] = source.choice(words)
        pairs.append((100 + k, " ".join(text)))
    rows = near_duplicates(documents(pairs), block_rows=block_rows).collect()
    assert len(rows) == len(pairs)
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in pairs if doc_id is not None}
    want = groups_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {row.doc_id: row.component_id for row in rows if row.doc_id is not None} == want
    assert all(int(row.fingerprint, 16) == prints[row.doc_id] for row in rows if row.doc_id is not None)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents([*odd_rows, (50, odd_rows[3][1]), (51, "")])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 4, 5, 5, 6, 7]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def test_repeated_lines_match_all_pairs(documents, odd_rows):
    source = random.Random(9)
    words = [f"Wort{k}" for k in range(40)]
    lines = [source.choices(words, k=n) for n in (3, 6, 9, 10, 11, 33, 64, 65, 130)] + [["Wort1"] * 13, ["Wort1", "Wort2"] * 8]
    pairs = []
    for doc_id in range(60):
        text = []
        for line in source.sample(lines, 4):
            line = list(line)
            change = source.randrange(5)
            place = source.randrange(len(line))
            if change == 1:
                line[place] = source.choice(words)
            elif change == 2:
                del line[place]
            elif change == 3:
                line.insert(place, source.choice(words))
            text.append(" ".join(line))
        pairs.append((doc_id + 10, "\n".join([*text, "short line"])))
    earlier, want = [], {}
    for doc_id, text in pairs:
        left = []
        for line in text.split("\n"):
            own = line.lower().split()
            near = any(own == old or len(own) >= 10 and len(old) >= 10 and one_edit(own, old) for old in earlier)
            if not near:
                left.append(line)
            earlier.append(own)
        want[doc_id] = "\n".join(left)
    docs = documents(pairs)
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {row.doc_id: row.text for row in found.collect()} == want


def test_very_long_lines_with_one_changed_word(documents):
    words = [f"w{k}" for k in range(100_000)]
    docs = documents([(1, " ".join(words)), (2, " ".join([*words[:70_000], "changed", *words[70_001:]])), (3, " ".join(words[::-1]))])
    assert {row.doc_id: len(row.text) > 0 for row in drop_repeated_lines(docs).collect()} == {1: True, 2: False, 3: True}


def test_short_lines_and_lines_without_spaces_are_compared(documents):
    docs = documents([(1, "Read more\n\n本页内容由编辑整理，转载请注明出处。\nfirst"), (2, "read more \n\nsecond\n本页内容由编辑整理，转载请注明出处。"),
                      (3, "third\nRead more\nthird")])
    assert {row.doc_id: row.text for row in drop_repeated_lines(docs).collect()} == {
        1: "Read more\n\n本页内容由编辑整理，转载请注明出处。\nfirst", 2: "\nsecond", 3: "third"}


def test_repeated_lines_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    found = sorted(((row.doc_id or 0, row.text) for row in drop_repeated_lines(docs).collect()), key=repr)
    assert found == sorted(((doc_id or 0, text) for doc_id, text in odd_rows), key=repr)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [50, 2048])
def test_vector_links_match_all_pairs(spark, block_rows):
    random_ = np.random.default_rng(2)
    base = random_.standard_normal((700, 24))
    near = base[:300] + random_.standard_normal((300, 24)) * random_.uniform(0.05, 0.6, (300, 1))
    group = base[0] + 0.1 * random_.standard_normal((150, 24))
    vectors = np.concatenate([base, near, group, base[5:9]]).astype(np.float32)
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24), (5005, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *((k, v, "x") for k, v in odd)], "vec_id long, embedding array<float>, node string")
    found = {row.vec_id: row for row in near_duplicate_vectors(table, block_rows=block_rows).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k, _ in odd)
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    counted = np.array([found[k].n_links for k in range(len(rows))])
    assert (counted <= links).all()
    assert counted.sum() >= 0.95 * links.sum()
    assert all(found[k].component_id <= k and found[k].kept == (found[k].component_id == k) for k in range(len(rows)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0
