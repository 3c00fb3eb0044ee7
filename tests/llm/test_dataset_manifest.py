import hashlib

from pyspark.sql import functions as F

from freshlake.llm import dataset_manifest as dm


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_log(nodes):
    """All nodes of a tree in the order in which they are complete: node by node, each after its children."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    ends = [(min(len(nodes), (i + 1) * 8**level), level, i) for level, found in enumerate(levels) for i in range(len(found))]
    return [(level, i, levels[level][i]) for _, level, i in sorted(ends)]


def test_places_follow_the_order_of_completion():
    for leaves in (1, 2, 8, 9, 64, 65, 513, 700):
        order = plain_log([digest(str(i)) for i in range(leaves)])
        assert [dm.position(level, i, leaves) for level, i, _ in order] == list(range(len(order)))


def test_log_and_proofs_of_trees_of_all_sizes(spark):
    sizes = {"one": 1, "two": 2, "eight": 8, "nine": 9, "page": 512, "more": 513, "large": 5000}
    rows = [(tree, n, i, digest(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, leaves long, number long, digest string")
    log = dm.write_log(leaves)
    found = {tree: {} for tree in sizes}
    for r in log.pages.collect():
        found[r.tree] |= {r.position + k: r.nodes[32 * k : 32 * k + 32].hex() for k in range(len(r.nodes) // 32)}
    for r in log.nodes.collect():
        assert found[r.tree].setdefault(r.position, r.digest) == r.digest
    tops = {r.tree: r.digest for r in log.tops().collect()}
    for tree, n in sizes.items():
        want = [d for _, _, d in plain_log([digest(f"{tree}{i}") for i in range(n)])]
        assert [found[tree][i] for i in sorted(found[tree])] == want
        assert tops[tree] == want[-1]

    asked = leaves.where("number % 3 = 0").select("tree", "number", "digest")
    ends = dm.prove(log, asked).select("tree", dm.fold(F.col("digest"), F.col("path")).alias("top")).collect()
    assert len(ends) == sum(-(-n // 3) for n in sizes.values())
    assert all(r.top == tops[r.tree] for r in ends)


def test_copies(spark):
    """Made-up documents, with nulls, a repeated row, equal ids and a column that the operator has too."""
    rows = [(1, "a", "en", None, "Hello", "Hello"), (1, "a", "en", None, "Hello", "hello"), (1, "b", "en", 2, None, None), (None, None, None, None, "", "x"), (2, None, "", 0, "ß", "ß")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, root string")
    out = dm.check_copies(docs, "root").collect()
    assert len(out) == 5 and len({r.root for r in out}) == 1 and len({r.subroot for r in out}) == 3
    assert sorted((r.doc_id or 0, r.verified) for r in out) == [(0, False), (1, False), (1, True), (1, True), (2, True)]
    assert all(r.verified for r in dm.check_copies(docs).collect())
    empty = dm.document_proofs(docs.limit(0))
    assert empty.count() == 0 and empty.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def test_leaf_is_the_digest_of_its_fields(spark):
    row = spark.range(1).select(dm.document_digest(F.lit(12), F.lit(None).cast("string"), F.lit("ä")).alias("d")).first()
    assert row.d == digest("2:12-2:ä")
