"""Scoring texts with an n-gram language model held in a log-frequency Bloom filter.

All words and word pairs of the training texts are counted and go into the model, however rare they
are, so the model grows with the corpus. It is split by n-gram hash into shards of bounded size, and no
worker ever needs more than one of them: texts are gathered into chunks, each chunk asks every shard
about its distinct n-grams that belong there, and the answers come back to the chunk.

Counts are quantised to powers of two. An n-gram of level q is put into its shard's Bloom filter q times,
as (n-gram, 1) to (n-gram, q); a count is read back by probing (n-gram, 1), (n-gram, 2) and so on
until one is absent. A pair's probability is interpolated with that of its second word, and that
with an even share for words the model doesn't hold.

``score_texts`` trains and scores in one pass over a table. Beside the model's score, every text gets an exact
add-one unigram score there; the shards return the exact counts of words for it. ``store_model`` writes the filters
to a folder, and ``score_with_model`` scores any other table with them later.

Tokens are words with A to Z lower-cased, and one end mark per text. They are told apart by 64-bit
hash. Null, empty and blank texts consist of the end mark. Repeated rows are scored, and counted in
training, one by one. Without training texts no token is known and both scores use even shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from freshlake.llm.text import lowered_words
from freshlake.session import stored

#: Weight of the pair model against the word model, and of the word model against even shares.
PAIR_WEIGHT = 0.4
WORD_WEIGHT = 0.95

#: Bits of the filter per entry, and bits set for each; about one absent entry in 150 seems present.
BITS_PER_ENTRY = 12
PROBES = 5

#: Tokens of a chunk of texts, and tokens of all texts for each shard; they bound a worker's memory.
CHUNK_TOKENS, SHARD_TOKENS = 500_000, 1_000_000

_SEED = 42
_END = xxh64_intdigest(b"", _SEED)  # no word is empty


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts in order, and the number of tokens of each text."""
    hashes, sizes = [], []
    for raw in texts:
        found = [xxh64_intdigest(w, _SEED) for w in lowered_words(raw)]
        found.append(_END)
        hashes.append(np.array(found, np.uint64))
        sizes.append(len(found))
    return np.concatenate(hashes), np.array(sizes)


def _pairs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first token follows an end mark."""
    before = np.roll(tokens, 1)
    before[np.cumsum(sizes) - sizes] = _END
    return _mix(before) + np.uint64(3) * tokens


def _in_parts(column: pa.Array, words: int) -> Iterator[list[bytes | None]]:
    """The texts of a batch in lists of about so many words, or one text."""
    part, size = [], 0
    for value in column:
        raw = value.as_py()
        part.append(raw)
        size += len(raw or b"") // 6
        if size > words:
            yield part
            part, size = [], 0
    if part:
        yield part


def _packed(numbers: np.ndarray, kind: type) -> bytes:
    """Numbers as all their first bytes, then all second bytes and so on; small ones compress well."""
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(raw: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


_CHUNK = "trained array<boolean>, sizes array<long>, words binary, tokens binary"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: hashes of the distinct words, and each token's place among them."""
    for batch in batches:
        start = 0
        for texts in _in_parts(batch.column("text"), CHUNK_TOKENS):
            tokens, sizes = _tokens(texts)
            words, at = np.unique(tokens, return_inverse=True)
            lists = [batch.column("document").slice(start, len(texts)), batch.column("trained").slice(start, len(texts)), pa.array(sizes)]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), x) for x in lists]
            columns += [pa.array([x], pa.binary()) for x in (words.tobytes(), _packed(at, np.uint32))]
            start += len(texts)
            yield pa.RecordBatch.from_arrays(columns, ["documents", "trained", "sizes", "words", "tokens"])


def _chunk_tokens(words: bytes, tokens: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint64)[_unpacked(tokens, np.uint32)]


_QUESTIONS = "shard long, chunk long, length byte, grams binary, n binary"


def _ask(shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words (length 1) and pairs (length 2) of each chunk by shard, in order of their
        hashes, with their counts in training texts. A shard holds one range of hashes."""
        for batch in batches:
            for i in range(batch.num_rows):
                chunk, trained, sizes, words, tokens = (batch.column(c)[i] for c in ("chunk", "trained", "sizes", "words", "tokens"))
                tokens, sizes = _chunk_tokens(words.as_py(), tokens.as_py()), sizes.values.to_numpy()
                counted = np.repeat(trained.values.to_numpy(zero_copy_only=False), sizes)
                for length, grams in ((1, tokens), (2, _pairs(tokens, sizes))):
                    gram, at = np.unique(grams, return_inverse=True)
                    n = np.bincount(at, counted)
                    shard, first = np.unique((gram >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), return_index=True)
                    parts = list(zip(first, [*first[1:], len(gram)], strict=True))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard.astype(np.int64)), pa.array([chunk.as_py()] * len(shard), pa.int64()), pa.array([length] * len(shard), pa.int8()),
                        pa.array([gram[a:b].tobytes() for a, b in parts], pa.binary()), pa.array([_packed(n[a:b], np.uint32) for a, b in parts], pa.binary()),
                    ], ["shard", "chunk", "length", "grams", "n"])

    return ask


def _places(grams: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Array (PROBES, n): the filter bits of (gram, level)."""
    a = _mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (a >> np.uint64(32)) | np.uint64(1)
    return np.stack([(a + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)])


@dataclass
class Filter:
    """Log-frequency Bloom filter over the n-grams of one shard."""

    words: np.ndarray  #: the filter's bits, 64 in each

    @classmethod
    def of(cls, grams: np.ndarray, n: np.ndarray) -> Filter:
        """Holds each of ``grams`` with its count, which is 1 or more."""
        levels = np.frexp(n)[1]  # 1 for 1, 2 for 2 and 3, 3 for 4 to 7
        bits = 1 << max(10, (BITS_PER_ENTRY * int(levels.sum()) - 1).bit_length())
        words = np.zeros(bits // 64, np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            places = _places(grams[levels >= level], level, bits).ravel()
            np.bitwise_or.at(words, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
        return cls(words)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Levels of n-grams as the filter holds them; 0 for absent ones."""
        level, asked, bits = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 64 * len(self.words)
        probe = 0
        while len(asked):
            probe += 1
            places = _places(grams[asked], probe, bits)
            present = np.all(self.words[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1), axis=0)
            asked = asked[present]
            level[asked] = probe
        return level


def estimated(levels: np.ndarray) -> np.ndarray:
    """Counts for levels: the middle of each, or 0."""
    return np.where(levels > 0, 1.4 * 2.0 ** (levels.astype(float) - 1), 0.0)


_ANSWERS = "shard long, chunk long, length byte, levels binary, counts binary, new_words long"


def _answer(asked: pa.Table) -> pa.Table:
    """Builds one shard from the counts of all chunks and answers each chunk: levels of its n-grams, and
    exact counts of its words. ``new_words`` adds up to the number of different training words."""
    pieces = [np.frombuffer(x, np.uint64) for x in asked["grams"].to_pylist()]
    n = np.concatenate([_unpacked(x, np.uint32) for x in asked["n"].to_pylist()])
    distinct, at = np.unique(np.concatenate(pieces), return_inverse=True)
    total = np.bincount(at, n)
    known = total > 0
    levels = Filter.of(distinct[known], total[known]).levels(distinct)
    is_word, levels_out, counts_out, new_words, start = np.zeros(len(distinct), bool), [], [], np.zeros(len(pieces), np.int64), 0
    for length, piece in zip(asked["length"].to_pylist(), pieces, strict=True):
        own = at[start : start + len(piece)]
        start += len(piece)
        levels_out.append(levels[own].tobytes())
        counts_out.append(_packed(total[own], np.uint64) if length == 1 else b"")
        if length == 1:
            is_word[own] = True
    new_words[0] = np.count_nonzero(is_word & known)
    return pa.table({
        "shard": asked["shard"], "chunk": asked["chunk"], "length": asked["length"],
        "levels": pa.array(levels_out, pa.binary()), "counts": pa.array(counts_out, pa.binary()), "new_words": pa.array(new_words)})


def log_probabilities(tokens: np.ndarray, sizes: np.ndarray, word_levels: np.ndarray, pair_levels: np.ndarray, n_tokens: int, n_words: int) -> np.ndarray:
    """The model's log10 probability of each token, from the levels of the distinct words and pairs in
    order of their hashes."""
    distinct, at = np.unique(tokens, return_inverse=True)
    held = estimated(word_levels)
    words = held[at]
    before = np.roll(words, 1)
    before[np.cumsum(sizes) - sizes] = held[np.searchsorted(distinct, np.uint64(_END))]
    pairs = estimated(pair_levels)[np.unique(_pairs(tokens, sizes), return_inverse=True)[1]]
    pairs = np.minimum(pairs, np.minimum(words, before))
    word = WORD_WEIGHT * np.minimum(words / max(n_tokens, 1), 1) + (1 - WORD_WEIGHT) / (n_words + 1)
    follows = np.divide(pairs, before, out=np.zeros(len(pairs)), where=before > 0)
    return np.log10(PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * word)


def _levels_by_length(answers: pa.Table) -> list[np.ndarray]:
    """Levels of a chunk's distinct words and pairs, in order of their hashes; ``answers`` are in order of shards."""
    length, levels = answers["length"].to_pylist(), answers["levels"].to_pylist()
    return [np.frombuffer(b"".join(x for k, x in zip(length, levels, strict=True) if k == wanted), np.uint8) for wanted in (1, 2)]


def _score(n_tokens: int, n_words: int):
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores of a chunk's texts from what the shards answered."""
        row = chunk.combine_chunks().to_batches()[0]
        sizes = row.column("sizes")[0].values.to_numpy()
        tokens = _chunk_tokens(row.column("words")[0].as_py(), row.column("tokens")[0].as_py())
        answers = answers.sort_by("shard")
        word_levels, pair_levels = _levels_by_length(answers)
        counts = np.concatenate([_unpacked(x, np.uint64) for x in answers["counts"].to_pylist()])
        exact = counts[_unpacked(row.column("tokens")[0].as_py(), np.uint32)]
        first = np.cumsum(sizes) - sizes
        base = np.log10(exact + 1.0) - np.log10(n_tokens + n_words + 1)
        return pa.table({
            "document": row.column("documents")[0].values,
            "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.add.reduceat((exact > 0).astype(np.int64), first)),
            "train_tokens": pa.array(np.full(len(sizes), n_tokens)),
            "base_score": pa.array(np.add.reduceat(base, first)),
            "score": pa.array(np.add.reduceat(log_probabilities(tokens, sizes, word_levels, pair_levels, n_tokens, n_words), first))})

    return score


def _chunks(docs: DataFrame, trained: Column) -> tuple[DataFrame, str]:
    """Stored chunks of the texts of ``docs``, and the type of the struct that holds the other columns."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]) if len(docs.columns) > 1 else F.struct(F.lit(None).cast("string").alias("none"))
    rows = docs.select(others.alias("document"), trained.alias("trained"), F.col("text").cast("binary").alias("text"))
    document = rows.schema["document"].dataType.simpleString()
    chunks = rows.mapInArrow(_gather, f"documents array<{document}>, {_CHUNK}")
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks"), document  # chunk numbers are fixed from here on


def _total(sizes: Column) -> Column:
    return F.coalesce(F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)), F.lit(0))


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Scores the ``text`` of every row with a model of the rows for which ``trained`` is true:
    ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens`` (all tokens of the training
    texts), ``base_score`` (exact, add-one unigrams) and ``score`` (the model's), both log10. The other
    columns come back inside the struct ``document``."""
    chunks, document = _chunks(docs, trained)
    counted = F.transform(F.arrays_zip("trained", "sizes"), lambda x: F.when(x["trained"], x["sizes"]).otherwise(F.lit(0).cast("long")))
    n_all, n_tokens = chunks.agg(_total(F.col("sizes")), _total(counted)).first()
    asked = chunks.drop("documents").mapInArrow(_ask(n_all // SHARD_TOKENS + 1), _QUESTIONS)
    answers = stored(asked.groupBy("shard").applyInArrow(_answer, _ANSWERS), "gram-answers")
    n_words = answers.agg(F.coalesce(F.sum("new_words"), F.lit(0))).first()[0]

    schema = f"document {document}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    both = chunks.groupBy("chunk").cogroup(answers.drop("new_words").groupBy("chunk"))
    return both.applyInArrow(_score(n_tokens, n_words), schema)


#: Chunks whose counts are added up before they reach a shard, so that a common word is not sent there by every chunk.
CHUNKS_AT_ONCE = 1000


def _added_up(asked: pa.Table) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """Distinct n-grams of one shard with their counts, by length."""
    lengths, grams, counts = [], [], []
    for length in sorted(set(asked["length"].to_pylist())):
        some = asked.filter(pc.equal(asked["length"], length))
        found, at = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in some["grams"].to_pylist()]), return_inverse=True)
        lengths.append(length)
        grams.append(found)
        counts.append(np.bincount(at, np.concatenate([_unpacked(x, np.uint32) for x in some["n"].to_pylist()])))
    return lengths, grams, counts


def _add_up(asked: pa.Table) -> pa.Table:
    lengths, grams, counts = _added_up(asked)
    most = 2**32 - 1  # far more than so many chunks hold, unless single texts are gigabytes long
    return pa.table({
        "shard": pa.array([asked["shard"][0].as_py()] * len(lengths), pa.int64()), "chunk": pa.array([0] * len(lengths), pa.int64()), "length": pa.array(lengths, pa.int8()),
        "grams": pa.array([g.tobytes() for g in grams], pa.binary()), "n": pa.array([_packed(np.minimum(n, most), np.uint32) for n in counts], pa.binary())})


def _build(asked: pa.Table) -> pa.Table:
    """One shard of a model: its filter, and how many different words it holds."""
    lengths, grams, counts = _added_up(asked)
    held = Filter.of(np.concatenate(grams), np.concatenate(counts))
    n_words = len(grams[lengths.index(1)]) if 1 in lengths else 0
    return pa.table({"shard": asked["shard"][:1], "filter": pa.array([held.words.tobytes()], pa.binary()), "n_words": pa.array([n_words], pa.int64())})


def store_model(docs: DataFrame, path: str) -> None:
    """Trains a model on the ``text`` of every row and writes it to the new folder ``path``, one row per shard."""
    chunks, _ = _chunks(docs.select("text"), F.lit(True))
    n_tokens, n_chunks = chunks.agg(_total(F.col("sizes")), F.count("*")).first()
    shards = n_tokens // SHARD_TOKENS + 1
    asked = chunks.drop("documents").mapInArrow(_ask(shards), _QUESTIONS)
    groups = -(-n_chunks // CHUNKS_AT_ONCE)
    if groups > 1:
        asked = asked.groupBy("shard", F.pmod(F.xxhash64("chunk"), F.lit(groups))).applyInArrow(_add_up, _QUESTIONS)
    built = asked.groupBy("shard").applyInArrow(_build, "shard long, filter binary, n_words long")
    built.select("*", F.lit(shards).cast("long").alias("shards"), F.lit(n_tokens).cast("long").alias("n_tokens")).write.parquet(path)


def _look_up(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Levels of the n-grams that some chunks ask one shard about."""
    held = Filter(np.frombuffer(shard["filter"][0].as_py(), np.uint64)) if shard.num_rows else None
    grams = [np.frombuffer(x, np.uint64) for x in asked["grams"].to_pylist()]
    levels = [(held.levels(g) if held else np.zeros(len(g), np.uint8)).tobytes() for g in grams]
    return pa.table({"shard": asked["shard"], "chunk": asked["chunk"], "length": asked["length"], "levels": pa.array(levels, pa.binary())})


def _score_by_model(n_tokens: int, n_words: int):
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.combine_chunks().to_batches()[0]
        sizes = row.column("sizes")[0].values.to_numpy()
        tokens = _chunk_tokens(row.column("words")[0].as_py(), row.column("tokens")[0].as_py())
        by_token = log_probabilities(tokens, sizes, *_levels_by_length(answers.sort_by("shard")), n_tokens, n_words)
        return pa.table({"document": row.column("documents")[0].values, "n_tokens": pa.array(sizes), "score": pa.array(np.add.reduceat(by_token, np.cumsum(sizes) - sizes))})

    return score


def score_with_model(docs: DataFrame, path: str) -> DataFrame:
    """Scores the ``text`` of every row with the model that ``store_model`` wrote to ``path``: ``n_tokens`` and ``score``
    (log10). The other columns come back inside the struct ``document``.

    A table much larger than the training texts asks each shard in several parts, each with a copy of its filter."""
    model = docs.sparkSession.read.parquet(path)
    shards, n_tokens, n_words = model.agg(*[F.coalesce(x, F.lit(0)) for x in (F.max("shards"), F.max("n_tokens"), F.sum("n_words"))]).first()
    shards = max(shards, 1)
    chunks, document = _chunks(docs, F.lit(False))
    parts = chunks.agg(_total(F.col("sizes"))).first()[0] // (shards * SHARD_TOKENS) + 1
    asked = chunks.drop("documents").mapInArrow(_ask(shards), _QUESTIONS).drop("n").withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(parts)))
    filters = model.select("shard", "filter", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    answers = asked.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(_look_up, "shard long, chunk long, length byte, levels binary")
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return scored.applyInArrow(_score_by_model(n_tokens, n_words), f"document {document}, n_tokens long, score double")


#: Documents are dealt into folds by a checksum of their id; one fold is left out of training.
FOLDS, HELD_OUT_FOLD = 7, 2


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document of the ``documents`` table, held-out ones included."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    scored = score_texts(docs, ~F.col("held_out"))
    return scored.select("document.doc_id", "document.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
