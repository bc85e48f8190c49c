"""Subword ids and packed sequences against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from partweave.llm.sequence_packing import TextEncoder, best_fit, pack, pack_texts
from partweave.llm.subword_codec import SubwordCodec, round_trip_digests

ALPHABET = "abc deXYZ  \n\t'ΣİßAéȨ́01½²'s'll!?.,<|>\x1c\x85\xa0\u200b\u3000漢😀\x00"


def random_texts(n: int) -> list[str]:
    r = random.Random(7)
    return ["".join(r.choice(ALPHABET) for _ in range(r.randint(0, 50))) for _ in range(n)] + [
        "a<|endoftext|>b", "<|endoftext|>", "ab" * 800, "ΑΣ ΑΣ.", "don't I'LL"]


def test_codec_equals_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, codec, texts = Tokenizer.from_file(path), SubwordCodec(open(path).read()), random_texts(5000)
    found = library.encode_batch(texts, add_special_tokens=False)
    for text, expected, (ids, back, n) in zip(texts, found, codec.round_trip(texts)):
        assert ids == " ".join(map(str, expected.ids)) and n == len(expected.ids), text
        assert back == library.decode(expected.ids, skip_special_tokens=False), text


def test_text_encoder_equals_the_library(tokenizer_dir):
    path, texts = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), random_texts(5000)
    encoder = TextEncoder(open(path).read())
    for n in (999, 1000, 1001, 1_200_000):
        texts += [f"a{' ' * n}b", " " * n, f"x\n{' ' * n}\n", f"{chr(0x2003) * n} {chr(9) * n}end", f"a{' ' * n}<|endoftext|>{' ' * n}7"]
    for text, expected in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert encoder.ids(text).tolist() == expected.ids, text[:100]


def test_digests_of_odd_rows(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = round_trip_digests(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    empty = hashlib.sha256(b"").hexdigest()
    assert {(r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows if r.doc_id in (0, 1, 2)} == {(0, empty, empty)}
    assert round_trip_digests(no_docs, path).count() == 0


def test_packing_covers_every_token_once(odd_docs, no_docs, tokenizer_dir):
    path, capacity = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 64
    rows = pack_texts(odd_docs, path, capacity=capacity).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in places.values():  # gapless from 0, within the capacity
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    library = Tokenizer.from_file(path)
    long = [r.text for r in odd_docs.where("doc_id = 9").collect()][0]
    ids = np.array([*library.encode(long, add_special_tokens=False).ids, 0], "<u4")
    pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 9)
    assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == capacity for p in pieces[1:])
    assert all(crc == zlib.crc32(ids[start:start + length].tobytes()) for _, start, length, crc in pieces)
    assert pack_texts(no_docs, path).count() == 0


def test_groups_share_their_last_sequences(store, tokenizer_dir):
    docs = store([(i, "word " * (i % 29)) for i in range(600)], "doc_id long, text string")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    for group_pieces, slack in ((10_000, 0), (90, 2), (3, 60)):
        rows = pack_texts(docs, path, capacity=64, group_pieces=group_pieces).collect()
        assert sorted(r.doc_id for r in rows) == [*range(600)]
        placed = {}
        for r in rows:
            placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for places in placed.values():
            places.sort()
            assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
            assert sum(n for _, n in places) <= 64
        assert len(placed) <= -(-sum(r.length for r in rows) // 64) + slack


@pytest.mark.parametrize("seed", range(30))
def test_search_keeps_pieces_and_saves_sequences(seed):
    r = random.Random(seed)
    lengths = [r.randint(250, 1100) for _ in range(r.randint(0, 300))]
    packed = pack(lengths, 2048)
    assert sorted(i for items in packed for i in items) == [*range(len(lengths))]
    assert all(sum(lengths[i] for i in items) <= 2048 for items in packed)
    assert len(packed) <= len(best_fit(lengths, 2048))
