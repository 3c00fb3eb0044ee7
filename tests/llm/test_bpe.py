import hashlib
import os
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from freshlake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [
    None, "", " \n\t ", "The quick brown fox.", "don't WE'LL 's 123 4½", "ÄÖÜ ß é é İSTANBUL ΟΔΟΣ Σ", "a\x1cb \x85c\xa0d　e",
    "日本語 のテキスト 👍🏽 ﬁ​", "x<|endoftext|>y <|startoftext|>", "qzöäzx" * 40, "w" * 3000, "one two " * 4000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_tokens_equal_the_library(library):
    with open(FILE, encoding="utf-8") as f:
        encoder = bpe.FragmentEncoder(f.read())
    for text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want = (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
        assert encoder.encode(text and text.encode()) == want
        assert np.frombuffer(encoder.ids(text and text.encode()), np.int32).tolist() == ids


def test_long_fragments_are_not_kept():
    """Made-up texts without spaces."""
    with open(FILE, encoding="utf-8") as f:
        encoder = bpe.FragmentEncoder(f.read())
    tracemalloc.start()
    for i in range(100):
        text = f"{i}日本語のテキスト{i}x" * 400
        encoder.encode(text.encode())
        encoder.ids(text.encode())
    assert tracemalloc.get_traced_memory()[0] < 5_000_000
    tracemalloc.stop()


def test_round_trip_of_documents(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, d string")
    got = {r.doc_id: r for r in bpe.round_trip(docs, FILE).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoded_documents_keep_their_columns(spark, library):
    docs = spark.createDataFrame([(1, "The fox", "x"), (1, "The fox", "x"), (2, None, None)], "doc_id long, text string, d string")
    out = bpe.encode_documents(docs, FILE)
    assert out.columns == ["doc_id", "text", "d", "token_ids"]
    assert sorted(list(r.token_ids) for r in out.collect()) == sorted([library.encode("The fox", add_special_tokens=False).ids] * 2 + [[]])
    assert bpe.encode_documents(docs.limit(0), FILE).count() == 0
    assert bpe.round_trip(docs.limit(0), FILE).count() == 0
