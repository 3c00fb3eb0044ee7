import random
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from freshlake.llm import simhash_dedup as sd
from freshlake.llm.bit_slices import linked_sets


def slow_fingerprint(text, width=3):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(codes, radius):
    """Smallest index reachable from each index, links at ``radius`` or fewer differing bits."""
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(codes)), 2):
            if (codes[i] ^ codes[j]).bit_count() <= radius and root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def near_codes(seed, n):
    """Made-up fingerprints: chains of codes a few bits apart, among unrelated ones."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64)]
    while len(codes) < n:
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
        codes.append(rng.choice(codes[-6:]) ^ flips if rng.random() < 0.7 else rng.getrandbits(64))
    return list(dict.fromkeys(codes))


def test_fingerprint_equals_its_definition():
    for text in [None, "", " \n", "one", "Two words", "The THE the the", "Äpfel ÄPFEL b c d", "a b c d e f g " * 900]:
        assert sd.fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


def test_bit_slices_equal_brute_force():
    for radius in (0, 1, 3, 4):
        for n in (1, 2, 63, 64, 65, 200):
            codes = near_codes(n + radius, n)
            got = linked_sets(np.array(codes, np.uint64), np.full(len(codes), len(codes)), radius)
            assert got.tolist() == slow_components(codes, radius)


def test_bit_slices_stay_within_groups():
    codes = np.array([5, 5, 5, 7, 1 << 40], np.uint64)
    assert linked_sets(codes, np.array([2, 2, 5, 5, 5]), 3).tolist() == [0, 0, 2, 2, 2]
    assert linked_sets(np.zeros(0, np.uint64), np.zeros(0, np.int64), 3).tolist() == []


def test_links_equal_brute_force_with_whole_and_cut_buckets(spark):
    codes = near_codes(7, 300)
    want = slow_components(codes, 3)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    for piece in (sd.PIECE, 4):
        links = sd.linked_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), 3, piece)
        found = {r.node: r.root for r in sd.connected_components(links).collect()}
        groups = {}
        for i, c in enumerate(signed):
            groups.setdefault(found.get(c, c), []).append(want[i])
        assert all(len(set(g)) == 1 for g in groups.values()) and len(groups) == len(set(want))


def test_documents_with_nulls_copies_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(4, text, 1), (2, text.upper(), 2), (9, text + " more", 3), (9, text + " more", 3), (5, None, 4), (6, " \n", 5), (7, "apart from all others", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code int")
    got = {(r.doc_id, r.component_id) for r in sd.near_duplicates(docs).collect()}
    assert {(2, 2), (4, 2), (5, 5), (6, 5), (7, 7)} <= got and (9, 2) in got
    kept = sd.keep_one_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]
    assert sd.near_duplicates(docs.limit(0)).count() == 0


def test_documents_without_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(None, "lone text here"), (None, "lone text here"), (3, "another text there")], "doc_id long, text string")
    assert sorted(r.text for r in sd.keep_one_each(docs).collect()) == ["another text there", "lone text here"]
