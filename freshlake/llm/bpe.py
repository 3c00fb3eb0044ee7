"""Encoding texts as byte-pair tokens, and decoding them again.

A text is cut where no token can reach across, the fragments are encoded on their own, and their
tokens are put together in order. Such cuts are certain: white space belongs to no token, and inside
a word two neighbouring bytes that no vocabulary token contains side by side can never be merged.
Fragments are short and recur, so each worker keeps the tokens of those it has met.

The result equals that of the ``tokenizers`` library for the whole text, without added special
tokens, truncation or padding. The names of special tokens inside a text become those tokens, as
they do there.

Works for vocabularies of the ``tokenizers`` file format whose model is BPE, whose pre-tokenizer drops
white space and ends in byte-level symbols, and which has no decoder, post-processor or word prefix.
Null and empty texts have no tokens. Texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Fragments whose tokens a worker keeps, and the bytes of the longest of them: about 40 MB of ids, or 100 MB of texts.
KEPT_FRAGMENTS, KEPT_BYTES = 250_000, 64

#: Steps for which splitting into words takes one regular expression in texts of printable Latin-1
#: characters; other texts and other tokenizers go through the library's own steps.
_LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_LATIN = re.compile("[!-~¡-ÿ]+")

# Byte-level symbols: printable Latin-1 characters stand for their own byte, the other bytes take
# the characters from 256 on, in order.
_OTHER_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate(_OTHER_BYTES)}


def _tokenize(model: BPE, kept: int) -> Callable[[str], list[tuple[int, str]]]:
    """Tokens (id and text) of a piece; those of the latest short pieces are kept."""
    tokens = lambda piece: [(t.id, t.value) for t in model.tokenize(piece)]
    short = lru_cache(kept)(tokens)
    return lambda piece: short(piece) if len(piece) <= KEPT_BYTES else tokens(piece)


class FragmentEncoder:
    """Encodes texts fragment by fragment with the vocabulary of one tokenizer file."""

    def __init__(self, definition: str) -> None:
        file = json.loads(definition)
        model = file["model"]
        steps = (file["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        plain = (file["normalizer"] or {}).get("normalizers") == _LOWER_CASE and len(steps) == 2 and steps[0].get("invert")
        self._word = regex.compile(steps[0]["pattern"]["Regex"]) if plain else None
        self._suffix = model["end_of_word_suffix"] or ""
        self._tokenizer = Tokenizer.from_str(definition)
        self._inner = BPE(model["vocab"], [tuple(m) for m in model["merges"]])  # for fragments that don't end a word
        self._last = self._tokenizer.model
        bare = (t.removesuffix(self._suffix) for t in model["vocab"])
        self._mergeable = {t[i : i + 2] for t in bare for i in range(len(t) - 1)}
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._special = special
        self._special_names = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._kept_texts: dict[bytes, tuple[int, str, str]] = {}
        self._kept_ids: dict[bytes, bytes] = {}
        self._inner_tokens, self._last_tokens = _tokenize(self._inner, 20_000), _tokenize(self._last, 50_000)

    def _words(self, text: str) -> list[str]:
        """The words of a text as the tokenizer splits it, one symbol per byte."""
        if self._word and _LATIN.fullmatch(text):
            found = self._word.findall(text.lower())
            return found if text.isascii() else [w.encode().decode("latin-1").translate(_BYTE_SYMBOLS) for w in found]
        clean = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        return [w for w, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(clean)]

    def _encode_plain(self, text: str) -> list[tuple[int, str]]:
        """Each word is cut between symbols that no token has side by side."""
        out, mergeable = [], self._mergeable
        for word in self._words(text):
            start = 0
            for i, pair in enumerate(map(str.__add__, word, word[1:]), 1):
                if pair not in mergeable:
                    out += self._inner_tokens(word[start:i])
                    start = i
            out += self._last_tokens(word[start:])
        return out

    def _encode_fragment(self, raw: bytes) -> list[tuple[int, str]]:
        text, tokens = raw.decode(), []
        for part in self._special_names.split(text) if self._special_names else [text]:
            if part in self._special:
                tokens.append((self._special[part], part))
            elif part:
                tokens += self._encode_plain(part)
        return tokens

    def _parts(self, raw: bytes | None, kept: dict, made: Callable) -> list:
        """What ``made`` makes of the tokens of each fragment of a text."""
        parts = []
        for fragment in (raw or b"").split():
            part = kept.get(fragment)
            if part is None:
                part = made(self._encode_fragment(fragment))
                if len(kept) < KEPT_FRAGMENTS and len(fragment) <= KEPT_BYTES:
                    kept[fragment] = part
            parts.append(part)
        return parts

    def encode(self, raw: bytes | None) -> tuple[int, str, str]:
        """Number of tokens, their ids and their decoded text, for a UTF-8 text."""
        made = lambda tokens: (len(tokens), " ".join(str(i) for i, _ in tokens), " ".join(t for _, t in tokens))
        parts = [p for p in self._parts(raw, self._kept_texts, made) if p[0]]
        return sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])

    def ids(self, raw: bytes | None) -> bytes:
        """Token ids of a UTF-8 text, as 32-bit numbers."""
        return b"".join(self._parts(raw, self._kept_ids, lambda tokens: np.array([i for i, _ in tokens], np.int32).tobytes()))


_ENCODERS: dict[str, FragmentEncoder] = {}


def _encoder(definition: str, name: str) -> FragmentEncoder:
    """The worker's encoder for a tokenizer file, built once."""
    if name not in _ENCODERS:
        _ENCODERS[name] = FragmentEncoder(definition)
    return _ENCODERS[name]


def _read(spark: SparkSession, path: str):
    """The tokenizer file, sent to the workers (a vocabulary file, a few MB whatever the corpus)."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    return spark.sparkContext.broadcast(definition), hashlib.sha256(definition.encode()).hexdigest()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """All rows and columns of ``docs`` with a column ``token_ids`` (array of int) for ``text``; a
    column of that name is replaced."""
    sent, name = _read(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def token_ids(raw: pa.Array) -> pa.Array:
        encoder = _encoder(sent.value, name)
        found = [encoder.ids(text.as_py()) for text in raw]
        ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    kept = [c for c in docs.columns if c != "token_ids"]
    return docs.select(*kept, token_ids(F.col("text").cast("binary")).alias("token_ids"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, and SHA-256 digests of the ids (decimal, joined by spaces)
    and of the decoded text."""
    sent, name = _read(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(raw: pd.Series) -> pd.DataFrame:
        encoder = _encoder(sent.value, name)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        rows = [(n, digest(ids), digest(text)) for n, ids, text in map(encoder.encode, raw)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.col("text").cast("binary")).alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token digests of every document of the ``documents`` table. The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
