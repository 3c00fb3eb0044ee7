import random
from itertools import combinations

import numpy as np

from freshlake.llm import minhash_dedup as md
from freshlake.llm.similarity_sketch import shingle_set, sketch


def plain_set(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for space in "\t\n\x0b\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """Smallest id that links lead to from each text (id to text), comparing all pairs."""
    sets, root = {i: plain_set(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(sets[i]), root[i]) for i in texts}


def made_up_texts(seed, families=12):
    """Texts of made-up words: families of copies with a few words changed, so that many pairs lie close to
    either side of the threshold."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d", "a b c d e", "ß É x y z", "ß é x y z"]
    for _ in range(families):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 60, 150, 400]))]
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(5)
    for n, shared in ((1, 1), (3, 2), (40, 30), (2000, 1700)):
        agree = []
        for _ in range(40):
            pool = rng.integers(0, 2**63, 2 * n - shared, dtype=np.uint64)
            a, b = sketch(pool[:n], 320), sketch(pool[n - shared :], 320)
            assert a.max() < 2**64 - 1
            agree.append(np.mean(a == b))
        assert abs(np.mean(agree) - shared / (2 * n - shared)) < 0.03


def test_set_equals_its_definition():
    for text in made_up_texts(1).values():
        assert len(shingle_set(None if text is None else text.encode(), 5)) == len(plain_set(text))


def test_linked_sets_equal_all_pairs():
    for seed in range(6):
        texts = {i: t for i, t in made_up_texts(seed).items() if plain_set(t)}
        root = md.linked_sets([shingle_set(t.encode(), 5) for t in texts.values()], 85)
        first = {}
        got = [first.setdefault(r, i) for r, i in zip(root, texts)]
        assert got == [r for _, r in plain_groups(texts).values()]


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts(7)
    docs = spark.createDataFrame([(i, t, "x", i % 3) for i, t in texts.items()], "doc_id long, text string, code string, node int")
    want = plain_groups(texts)
    for piece in (md.PIECE, 700):  # one task for each group, and many
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in md.near_duplicates(docs.repartition(3), piece=piece).collect()}
        assert got == want


def test_odd_tables(spark):
    rows = [(None, "a b c d e f g"), (None, "a b c d e f g"), (4, "A b c d e f g"), (None, "alone"), (3, "x"), (3, "x"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in md.near_duplicates(docs).collect())
    assert got == [(0, 1, 0), (0, 3, 4), (0, 3, 4), (3, 0, 3), (3, 1, 3), (3, 1, 3), (4, 3, 4)]
    assert md.near_duplicates(docs.limit(0)).count() == 0
