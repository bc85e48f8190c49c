"""Exact and near copies against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from partweave.llm.connected import component_roots
from partweave.llm.exact_copies import drop_copies, mark_copies
from partweave.llm.near_copies import agreeing_masks, drop_near_copies, near_copy_groups, near_links
from partweave.llm.quality_rules import drop_low_quality
from partweave.session import session_conf


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts_with_copies(n: int) -> list[str]:
    """Texts with exact copies, shared openings, and copies that differ in one late word."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    base = [" ".join(word() for _ in range(r.choice((0, 1, 3, 60, 900)))) for _ in range(n // 4)]
    changed = [t.rpartition(" ")[0] + " z" for t in base]
    return base + changed + [r.choice(base) for _ in range(n // 4)] + [r.choice(base) + "!" for _ in range(n // 4)]


def test_exact_copies(store):
    texts = texts_with_copies(240)
    docs = store([(i * 7 % 241, t) for i, t in enumerate(texts)], "doc_id long, text string")
    by_text = {}
    for r in docs.collect():
        by_text.setdefault(r.text, []).append(r.doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in by_text.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()} == expected


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = mark_copies(odd_docs, carry=["doc_id", "text"]).collect()
    assert len(rows) == odd_docs.count()
    groups = {}
    for r in rows:
        groups.setdefault(r.text or "", []).append(r)
    for group in groups.values():
        assert [r.kept for r in group].count(True) == 1
        assert {r.group_size for r in group} == {len(group)}
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(groups)
    assert drop_copies(no_docs).count() == mark_copies(no_docs).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 40)]])
def test_component_roots(spark, links):
    r = random.Random(len(links))
    links = links + [(r.randrange(100, 160), r.randrange(100, 160)) for _ in range(25 if links else 0)]
    expected = components({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    found = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_near_copies(store):
    texts = texts_with_copies(240)
    docs = store([*enumerate(texts)], "doc_id long, text string")
    prints = [fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = components(range(len(texts)), near)
    rows = near_copy_groups(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == set(expected.values())


@pytest.mark.parametrize("slice_size", [4, 40, 2048])
def test_links_in_full_buckets(spark, slice_size):
    """Fingerprints that share many bits, so that buckets are split by further bits, and finer ones into slices."""
    r = random.Random(slice_size)
    centres = [r.getrandbits(64) & ~0xFFFFF for _ in range(4)]
    prints = sorted({r.choice(centres) ^ r.getrandbits(20) for _ in range(250)}
                    | {c ^ sum(1 << b for b in r.sample(range(64), 3)) for c in centres for _ in range(30)})
    expected = components(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3])
    fps = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fp long")
    links = [(r.a % 2**64, r.b % 2**64) for r in near_links(fps, 3, slice_size).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert components(prints, links) == expected


def test_masks_cover_every_choice_of_bits():
    r = random.Random(5)
    for blocks, most_bits in ((5, 3), (6, 3), (5, 0), (6, 4)):
        masks = agreeing_masks(2**64 - 1, blocks, most_bits)
        for _ in range(500):
            changed = sum(1 << b for b in r.sample(range(64), most_bits))
            assert any(not changed & m for m in masks)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_copy_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.fingerprint, r.component_id) for r in rows if r.doc_id in (0, 1, 2)} == {("0" * 16, 0)}
    left = drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.where("lower(text) = 'same text here'").count() == 1
    assert near_copy_groups(no_docs).count() == drop_near_copies(no_docs).count() == 0
    with pytest.raises(ValueError):
        near_copy_groups(odd_docs, most_bits=5)


def test_rows_are_found_again_when_scans_are_cut_anew(spark, store):
    texts = [f"text {i // 2} " + " ".join(f"w{i // 2}x{j}" for j in range(60 if i < 60 else 9)) for i in range(80)]
    docs = store([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = store([], "doc_id long, quality int")
    expected = {drop_copies: set(range(1, 80, 2)), drop_near_copies: set(range(0, 80, 2)),
                lambda d: drop_low_quality(d, labels): set(range(60)),
                lambda d: mark_copies(d).where("kept"): set(range(1, 80, 2))}
    for drop, ids in expected.items():
        with session_conf(spark, {"spark.sql.files.minPartitionNum": 1}):
            left = drop(docs)
        with session_conf(spark, {"spark.sql.files.minPartitionNum": 64, "spark.sql.files.openCostInBytes": 1}):
            assert sorted(r.doc_id for r in left.collect()) == sorted(ids)
