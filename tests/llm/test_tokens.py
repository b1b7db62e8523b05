"""Encoding, packing, record files and shards: exact round trips."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockmart.llm import packing, records
from dockmart.llm.packing import pack
from dockmart.llm.sharding import assign_shards
from dockmart.llm.tokens import Encoder, default_tokenizer, read_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_model(default_tokenizer()))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab'sé東 \n\t  \x1c.,12!"), max_size=25), min_size=1, max_size=6))
def test_pieces_give_the_same_ids_as_whole_texts(texts):
    encoder = Encoder(read_model(default_tokenizer()))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [[*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want


def test_packing_encodes_little_text_at_once(monkeypatch):
    """A worker's memory follows the text that is encoded together; the tasks' context is a stand-in."""
    encode, sizes = Encoder.encode, []

    def measured(self, texts):
        sizes.append(sum(map(len, texts.to_pylist())))
        return encode(self, texts)

    monkeypatch.setattr(Encoder, "encode", measured)
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Context", (), {"partitionId": lambda self: 0})())
    texts = [f"made up text {k} " * 2000 for k in range(90)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(90)), "text": texts})
    rows = pa.Table.from_batches(packing._pack(iter([batch]), read_model(default_tokenizer()), (1024,), 16384)).to_pylist()
    assert {row["doc_id"] for row in rows} == set(range(90))
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) <= 1_000_000


def test_packing_holds_every_id_once(documents, odd_rows, plain):
    pairs = [(10 + k, "some words " * (k * 7 % 400)) for k in range(80)] + odd_rows
    rows = pack(documents(pairs)).collect()
    texts = dict(pairs)
    pieces, sequences, steps = defaultdict(set), defaultdict(list), defaultdict(int)
    for row in rows:
        ids = np.array(plain(texts[row.doc_id]), dtype="<u4")
        assert row.doc_tokens == len(ids) and row.ids_crc32 == crc32(ids[row.start:row.start + row.length].tobytes())
        pieces[row.doc_id, row.doc_tokens].add((row.start, row.length))
        sequences[row.sequence_id, row.window].append((row.offset, row.length))
        steps[row.step_id] += row.length
    for (_, tokens), own in pieces.items():
        assert sum(length for _, length in own) == tokens
        assert [start for start, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
    filled = 0
    for (_, window), own in sequences.items():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        filled += sum(n for _, n in own) == window
    assert filled >= len(sequences) - 3  # the last window of each partition may hold padding
    assert pack(documents(pairs).limit(0)).count() == 0


def test_records_are_read_back_in_order(documents, odd_rows, plain, tmp_path):
    pairs = [*odd_rows, *((20 + k, f"text number {k}") for k in range(50))]
    files = records.write_records(documents(pairs), f"file://{tmp_path}/tokens")
    found = sorted(records.read_summary(files).collect(), key=lambda row: row.start)
    order = [row.doc_id for row in found]
    assert order == sorted(order, key=lambda x: -1 if x is None else x) and len(order) == len(pairs)
    texts, start = dict(pairs), 0
    for row in found:
        ids = np.array(plain(texts[row.doc_id]), dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    file = max(files.collect(), key=lambda row: row.records)
    doc_id, ids = records.read_one(file.path, file.records - 1)
    assert ids.tolist() == plain(texts[doc_id])
    assert records.read_summary(records.write_records(documents(pairs).limit(0), f"file://{tmp_path}/none")).count() == 0


def test_checksums_follow_the_standard():
    # The check values of CRC-32C for 32 zero bytes and for 32 bytes of 0xFF.
    words = [np.zeros(8, dtype="<u4"), np.full(8, 0xFFFFFFFF, dtype="<u4")]
    assert records.crc32c(words).tolist() == [0x8A9136AA, 0x62A8AB43]
    for ids in ([], [5], [1, 2], [65_535, 65_536, 7]):
        frame = bytearray(b"".join(records._frames([records.payload(-3, np.array(ids, dtype="<u4"))])))
        doc_id, found, end = records.parse_record(bytes(frame))
        assert (doc_id, found.tolist(), end) == (-3, ids, len(frame))
    frame[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.parse_record(bytes(frame))


def test_shards_are_even_and_stable(documents, odd_rows):
    pairs = [*odd_rows, *[(5000, "often repeated row")] * 700, *((20 + k, f"text {k}") for k in range(2000))]
    docs = documents(pairs)
    slots, sizes = defaultdict(list), 0
    for row in assign_shards(docs, 16).collect():
        slots[row.shard].append(row.slot)
        sizes += row["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and sum(map(len, slots.values())) == len(pairs)
    assert sizes == sum(len((text or "").encode()) + 1 for _, text in pairs)
    assert assign_shards(docs.limit(0)).count() == 0


def test_a_further_shard_moves_few_rows(documents):
    docs = documents([(k, f"text {k}") for k in range(6000)]).cache()
    before, after = ({row.doc_id: row.shard for row in assign_shards(docs, n).collect()} for n in (16, 17))
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.25  # dealing anew would move 0.94, and at least 0.06 must move
