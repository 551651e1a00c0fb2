"""Packing of tokenised documents into training sequences.

Texts are encoded on the executors and cut only where a document is longer
than a sequence. The pieces are then packed by bounded-space best fit: each
packing task keeps a fixed number of open sequences, found through a bit set
with one bit for each amount of free space. A piece goes to the fullest
sequence that has room; when too many are open, the fullest is closed.
"""

from __future__ import annotations

import gc
import json
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, staged

#: Characters that are composed and lower-cased alike by every library, one at a time, and white space.
_PLAIN = re.compile("[!-~\xa1-\u012f\u0132-\u017f\t-\r ]*")
#: Bytes 0-255 as the printable characters that byte-level vocabularies use: the printable
#: bytes of Latin-1 stand for themselves, the others for the characters from 256 on, in order.
_SELF = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: chr(b) for b in _SELF} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_SELF}))}


class WordEncoder:
    """Token ids of whole texts from a byte-level tokenizer that lower-cases and
    splits at white space.

    The ids of a word don't depend on its neighbours, so they are looked up in
    a table of the words seen so far, and only new words reach the tokenizer's
    model. The table has two halves of bounded size; words that go unused
    while one half fills up are forgotten. Ids are kept as little-endian
    unsigned 32-bit integers."""

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self._tokenizer.to_str())
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        ending = settings["model"]["end_of_word_suffix"]
        self._parts = regex.compile(split).findall
        # The model alone: without alignment to the original text, new words take a third of the time.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._max_words = max_words

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add ``words`` to the table. Those of plain characters are lower-cased already and
        consist of parts that are words, too, mostly of one, or of one and a punctuation mark."""
        if len(self._known) + len(words) > self._max_words:
            self._known, self._older = {}, self._known
        known = self._known
        other = [w for w in words if not w.isascii() and not _PLAIN.fullmatch(w) or w.isascii() and not w.isprintable()]
        if other:
            words = list(set(words).difference(other))
            known.update(zip(other, self._whole(other)))
        single = [w for w in words if w.isalpha()]
        split = {w: (w[:-1], w[-1]) if w[-1] in ".,;:?" and w[:-1].isalpha() else self._parts(w) for w in words if not w.isalpha()}
        if new := list({p for found in split.values() for p in found}.union(single).difference(known)):
            shown = [p if p.isascii() else p.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for p in new]
            lines = [" ".join(shown[i:i + 1000]) for i in range(0, len(shown), 1000)]
            found = self._model.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
            data, ends = ids.tobytes(), 4 * (np.flatnonzero(self._ends[ids]) + 1)
            at = 0
            for part, end in zip(new, ends.tolist(), strict=True):
                known[part] = data[at:end]
                at = end
        for word, found in split.items():
            if len(found) != 1:
                known[word] = b"".join([known[p] for p in found])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for NULL and empty texts."""
        for lo in range(0, len(texts), 256):
            group = [text or "" for text in texts[lo:lo + 256]]
            # Special tokens can span words, and some controls are white space to Python only.
            whole = {i for i, text in enumerate(group) if "<|" in text or any(c in text for c in "\x1c\x1d\x1e\x1f")}
            words = [[] if i in whole else text.lower().split() if text.isascii() or _PLAIN.fullmatch(text) else
                     [w.lower() if _PLAIN.fullmatch(w) else w for w in text.split()] for i, text in enumerate(group)]
            distinct = set().union(*words)
            if missing := distinct.difference(self._known):
                again = {w: self._older[w] for w in missing if w in self._older}
                half = self._known
                gc.disable()  # only strings and byte strings are made here, and scanning them takes half the time
                try:
                    self._learn([w for w in missing if w not in again])
                finally:
                    gc.enable()
                self._known.update(again)
                if self._known is not half:  # the half with the other words has become the older one
                    self._known.update({w: half[w] for w in distinct.difference(self._known)})
            ids_of = self._known.__getitem__
            for i, text in enumerate(group):
                yield self._whole([text])[0] if i in whole else b"".join(map(ids_of, words[i]))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, *, length: int, end_id: int, id_col: str,
                 text_col: str) -> DataFrame:
    """One row for each piece of at most ``length`` tokens of each document,
    whose ids are followed by ``end_id``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, piece, start, size, crc = [], [], [], [], []
            for i, ids in enumerate(encode(batch.column("text").to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    row.append(i), piece.append(k), start.append(at // 4)
                    size.append(len(part) // 4), crc.append(zlib.crc32(part))
            yield pa.record_batch({"doc_id": pc.take(batch.column("doc_id"), pa.array(row, pa.int64())),
                                   "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                                   "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """A fixed number of open sequences, keyed by free space."""

    def __init__(self, length: int, max_open: int):
        self.length, self.max_open = length, max_open
        self.free, self.open, self.started = 0, 0, 0
        self.at: dict[int, list[int]] = {}

    def _take(self, space: int) -> int:
        stack = self.at[space]
        number = stack.pop()
        if not stack:
            self.free ^= 1 << space
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that gets a piece of ``size`` tokens, and the place in it."""
        if fits := self.free >> size:
            space = size + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.max_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes for good
            space, number = self.length, self.started
            self.started += 1
        if left := space - size:
            self.at.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.length - space


def pack_documents(docs: DataFrame, tokenizer_file: str, *, length: int = 4096, end_id: int = 1,
                   max_open: int = 1024, pieces_per_task: int = 200_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.

    ``tokenizer_file`` must be readable on every executor. NULL and empty
    texts are one piece with the end token alone. Every row of ``docs`` is
    packed, those with equal ids too. Pieces are dealt to packing tasks by
    hash, about ``pieces_per_task`` to each, so no task grows with the corpus.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, length=length, end_id=end_id, id_col=id_col, text_col=text_col),
                    "pieces")
    shards = max(1, math.ceil(pieces.count() / pieces_per_task))
    schema = pieces.schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, sequences = None, OpenSequences(length, max_open)
        for batch in batches:
            number, place = [], []
            for s, size in zip(batch.column("shard").to_pylist(), batch.column("length").to_pylist()):
                if s != shard:
                    shard, sequences = s, OpenSequences(length, max_open)
                k, offset = sequences.place(size)
                number.append(s << 40 | k), place.append(offset)
            yield pa.record_batch([*(batch.column(f.name) for f in schema), pa.array(number, pa.int64()),
                                   pa.array(place, pa.int64())], [*schema.names, "sequence_id", "offset"])

    # The order of arrival is random but always the same: large and small pieces mix.
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = (pieces.withColumn("order", order).withColumn("shard", F.pmod(F.col("order"), F.lit(shards)))
             .repartition(shards, "shard").sortWithinPartitions("shard", "order", "doc_id", "piece"))
    return dealt.mapInArrow(pack, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
                            + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """The corpus packed into training sequences of 4,096 tokens. The tokenizer
    file defaults to the one in the folder that TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(corpus_table(spark, root, "documents"), path)
