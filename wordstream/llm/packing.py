"""Documents packed into token sequences of a fixed length."""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import numbered, read, saved, text_or_empty

MEMO_WORDS = 1_000_000
# Longer words are encoded again each time, so that the remembered ones fit in memory.
MEMO_CHARS = 64
#: A special token of the vocabulary, put between words that are encoded together.
BETWEEN = "<|startoftext|>"
#: What may surround a word without changing its tokens. An apostrophe can start a contraction.
AROUND = string.punctuation.replace("'", "")
_encoders: dict[str, "WordEncoder"] = {}


def _stays_letters(word: str) -> bool:
    """Whether ``word`` is letters only, also once composed and lower-cased: marks join punctuation."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit words.

    For tokenizers that never join text across a space, nor letters with
    punctuation.  Each distinct piece between spaces is encoded once and
    remembered, up to ``memo_words``: about 200 MB for a million.  Punctuation
    around a word is looked up apart from it, so only its letters are encoded.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo_words = memo_words
        self.between = self.tokenizer.token_to_id(BETWEEN)
        self.memo: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only, in one call, and cut after each token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(words):
            raw = ids.tobytes()
            self.memo.update(zip(words, (raw[a:b] for a, b in zip([0, *ends], ends))))
        else:  # some letters turn into letter and mark when normalised
            self._learn(words)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one call where the special token is theirs alone."""
        ids = self._ids([BETWEEN.join(words)])[0]
        cuts = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.between)
        if len(cuts) == len(words) - 1:
            self.memo.update(zip(words, (ids[a:b] for a, b in zip([0, *(cuts + 4)], [*cuts, len(ids)]))))
        else:
            self.memo.update(zip(words, self._ids(words)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.memo)
        if len(self.memo) + len(new) > self.memo_words:
            self.memo = {"": b""}
            new = set().union(*split) - {""}
        parts = {}
        for word in new:
            core = word.strip(AROUND)
            if core != word and _stays_letters(core) and "<|" not in word:
                parts[word] = word.partition(core)
        apart = set().union(new.difference(parts), *parts.values()).difference(self.memo)
        letters = [word for word in apart if word.isalpha()]
        for learn, words in ((self._learn_letters, letters), (self._learn, list(apart.difference(letters)))):
            for at in range(0, len(words), 2_000):
                learn(words[at:at + 2_000])
        get = self.memo.__getitem__
        self.memo.update([(word, get(a) + get(b) + get(c)) for word, (a, b, c) in parts.items()])
        encoded = [b"".join(map(get, words)) for words in split]
        if max(map(len, new), default=0) > MEMO_CHARS:
            for word in new | apart:
                if len(word) > MEMO_CHARS:
                    del self.memo[word]
        return encoded


def encoder(path: str, memo_words: int = MEMO_WORDS) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    _encoders[path].memo_words = memo_words
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text", keep_ids: bool = False, memo_words: int = MEMO_WORDS) -> DataFrame:
    """Documents as token ids plus ``end_id``, cut where longer than ``capacity``.

    Returns ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with
    ``keep_ids``, the ids themselves as ``ids`` (binary, 32-bit little-endian).
    A null or empty text is the single id ``end_id``.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    columns = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                few, owners, rows = batch.slice(at, 512), [], []
                for i, ids in enumerate(encoder(tokenizer, memo_words).encode(few["text"].to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        owners.append(i)
                        rows.append((piece, start // 4, len(own) // 4, zlib.crc32(own), own))
                made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                                                    pa.binary()))]
                yield pa.RecordBatch.from_arrays([few["id"].take(pa.array(owners)), *made][:len(columns)], columns)

    return docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def tokens_first(tokens: int) -> tuple[float, float, float]:
    """Weights by which room for tokens decides, and among sequences with equally much of
    it the room for documents and attention cost: together they weigh half a token at most."""
    return 1.0, 0.25 / tokens ** 2, 0.25 / tokens ** 2


def best_fit(counts: dict[int, int], tokens: int, documents: int, attention: int,
             weights: tuple[float, float, float] | None = None, rule: str = "norm") -> list[tuple]:
    """Place ``counts[length]`` pieces of each length into as few sequences as it can.

    Longest first.  A sequence has room for so many tokens, documents and
    attention cost (the sum of squared lengths).  Among open sequences with
    room on every count, the next piece goes to the one with the smallest
    weighted norm of what would be left (``rule="norm"``) or the largest
    weighted dot product of piece and room (``"dot"``).  ``weights`` are those of
    :func:`tokens_first` by default.  Equal sequences are handled together, so the
    work depends on the number of lengths only.

    Returns runs ``(length, first, sequence, each, offset)``: pieces of the
    length from number ``first`` on go to sequences from ``sequence`` on,
    ``each`` to a sequence, the first at ``offset``.
    """
    full = np.array([tokens, documents, attention], float)
    weight = np.array(weights or tokens_first(tokens))
    room = np.zeros((0, 3))
    where = np.zeros((0, 2), np.int64)  # first sequence, number of sequences
    runs, made = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > full).any():
            raise ValueError(f"no sequence can hold a piece of {length} tokens")
        done, count = 0, counts[length]
        live = (room[:, 0] > 0) & (room[:, 1] > 0) & (room[:, 2] > 0) & (where[:, 1] > 0)
        room, where = room[live], where[live]
        while done < count:
            fits = np.flatnonzero((room >= need).all(1) & (where[:, 1] > 0))
            if len(fits):
                rest = (room[fits] - need) / full
                by = ((rest * rest) @ weight if rule == "norm" else -((room[fits] / full * need / full) @ weight))
                pick = fits[np.argmin(by)]
                first, open_ = where[pick]
                have = room[pick].copy()
            else:
                pick, first, open_, have = None, made, 1 << 62, full
            each = int((have // need).min())
            left = count - done
            whole = min(int(open_), left // each)
            used = whole or 1
            put = each if whole else left
            runs.append((length, done, int(first), put, tokens - int(have[0])))
            done += used * put
            if pick is None:
                made += used
            else:
                where[pick] = first + used, open_ - used
            room = np.vstack([room, have - put * need])
            where = np.vstack([where, [first, used]])
    return runs


def pack(pieces: DataFrame, tokens: int, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] | None = None, rule: str = "norm") -> DataFrame:
    """Give every piece of ``token_pieces`` a ``sequence_id`` and an ``offset`` there.

    Only the number of pieces of each length goes to the driver: at most
    ``tokens`` numbers.  Pieces are numbered within their length and look up
    their place by that number.  ``pieces`` must be a stored table.  Without
    them, the limits on documents and attention cost never bind.
    """
    counts = {n: c for n, c in pieces.groupBy("length").count().collect()}
    runs: dict[int, list[tuple]] = {}
    for length, *run in best_fit(counts, tokens, documents or tokens, attention or tokens * tokens, weights, rule):
        runs.setdefault(length, []).append(tuple(run))
    spark = pieces.sparkSession
    plan = spark.createDataFrame(list(runs.items()), "length long, runs array<struct<"
                                 "first:long,sequence:long,each:long,offset:long>>")
    ranked = numbered(pieces, ["length"], ["id", "piece", "ids_crc32"], "__rank")
    own = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("__rank")), -1)
    placed = ranked.join(F.broadcast(plan), "length").withColumn("__run", own)
    after = F.col("__rank") - F.col("__run.first")
    each = F.col("__run.each")
    return (placed.withColumn("sequence_id", F.col("__run.sequence") + F.floor(after / each))
            .withColumn("offset", F.col("__run.offset") + after % each * F.col("length"))
            .drop("runs", "__rank", "__run"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (binary) and the
    ``documents`` in them; ``packed`` comes from pieces with ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
        F.col("parts.id").alias("documents"))


def fill_sequences(pieces: dict[int, list[tuple]], tokens: int) -> Iterator[tuple[list, bytes]]:
    """Pack pieces ``(owner, ids)``, given by length, and yield each sequence's owners and ids."""
    made: dict[int, list[tuple]] = {}
    runs = best_fit({n: len(own) for n, own in pieces.items()}, tokens, tokens, tokens * tokens)
    for length, own in groupby(runs, key=lambda run: run[0]):
        own = list(own)
        for (_, first, sequence, each, offset), end in zip(own, [run[1] for run in own[1:]] + [len(pieces[length])]):
            for n in range(end - first):
                made.setdefault(sequence + n // each, []).append((offset + n % each * length, *pieces[length][first + n]))
    for sequence in sorted(made):
        parts = sorted(made.pop(sequence), key=lambda part: part[0])
        yield [owner for _, owner, _ in parts], b"".join(ids for _, _, ids in parts)


def packed_partitions(docs: DataFrame, tokenizer: str, tokens: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", memo_words: int = MEMO_WORDS) -> DataFrame:
    """Token sequences, packed apart for every partition of ``docs``.

    Returns ``shard`` (the partition), ``sequence_id`` (from 0 in each), ``ids``
    (binary, 16-bit little-endian, so for vocabularies of up to 65,536 tokens) and
    ``documents``, the owners of its pieces in order.  Nothing is shuffled: what
    is mixed in ``docs`` stays so.  A task holds the ids of its partition, two bytes
    a token; Spark bounds partitions of a stored table by ``spark.sql.files.maxPartitionBytes``.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, list[tuple]] = {}
        for batch in batches:
            owners = batch["id"]
            for at in range(0, batch.num_rows, 512):
                few = batch.slice(at, 512)
                for owner, ids in zip(few["id"].to_pylist(), encoder(tokenizer, memo_words).encode(few["text"].to_pylist())):
                    short = np.frombuffer(ids + end, "<u4").astype("<u2").tobytes()
                    for start in range(0, len(short), 2 * tokens):
                        own = short[start:start + 2 * tokens]
                        pieces.setdefault(len(own) // 2, []).append((owner, own))
        if pieces:
            shard, filled = TaskContext.get().partitionId(), enumerate(fill_sequences(pieces, tokens))
            while some := list(islice(filled, 512)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(some), pa.int32()), pa.array([n for n, _ in some], pa.int64()),
                    pa.array([ids for _, (_, ids) in some], pa.binary()),
                    pa.array([own for _, (own, _) in some], pa.list_(owners.type))], ["shard", "sequence_id", "ids", "documents"])

    return docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text")).mapInArrow(
        fill, f"shard int, sequence_id long, ids binary, documents array<{kind}>")


def packed_documents(docs: DataFrame, tokenizer: str, tokens: int = 2048,
                     memo_words: int = MEMO_WORDS) -> DataFrame:
    """Where every piece of every document lies in sequences of ``tokens``."""
    placed = pack(saved(token_pieces(docs, tokenizer, tokens, memo_words=memo_words), "pieces"), tokens)
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32",
                         F.col("sequence_id").cast("long").alias("sequence_id"),
                         F.col("offset").cast("long").alias("offset"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with the lower-casing word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read(spark, folder, "documents"), path)
