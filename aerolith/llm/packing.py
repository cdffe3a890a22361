"""Pack tokenised documents into sequences that never cross a document."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.common import map_batches, shared, slices, text_rows
from aerolith.session import read_table

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"


class _WordCache:
    """Token ids of white-space separated words, each tokenised once.

    The tokenizer splits at white space before it merges, so a text's ids are its words' ids in
    a row; it lower-cases, so words are looked up in lower case. Once more than ``most`` words are
    held the cache starts anew.
    """

    def __init__(self, definition: str, most: int = 800_000):
        # Spark runs a task on each core already; the tokenizer's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.clear()

    def clear(self) -> None:
        self.places, self.ids = {}, np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # word i has the ids from ends[i] to ends[i + 1]

    @staticmethod
    def _room(held: np.ndarray, size: int) -> np.ndarray:
        while size > len(held):
            held = np.concatenate((held, np.zeros_like(held)))
        return held

    def _learn(self, words: list[bytes]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words],
                                                                 add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), np.uint32)
        first, used = len(self.places), int(self.ends[len(self.places)])
        self.ids = self._room(self.ids, used + len(flat))
        self.ids[used:used + len(flat)] = flat
        self.ends = self._room(self.ends, first + len(words) + 1)
        self.ends[first + 1:first + len(words) + 1] = used + np.cumsum(np.fromiter(map(len, found), np.int64))
        self.places.update(zip(words, range(first, first + len(words))))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``end`` after each text, and the number of ids of each text."""
        if len(self.places) > self.most:
            self.clear()
        # Arrow splits and numbers the words, so Python meets each word once a call; an empty word has no ids.
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
        words = split.flatten().dictionary_encode()
        known = words.dictionary.view(pa.binary()).to_pylist()
        if new := [w for w in known if w not in self.places]:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, known), np.int64, len(known))[words.indices.to_numpy()]
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)))
        ends = np.append(before, sizes.sum())[bounds]
        return np.insert(ids, ends[1:], end), np.diff(ends) + 1


@lru_cache(maxsize=1)
def _word_cache(definition: str) -> _WordCache:
    """The cache of this Python worker, which its later tasks go on using."""
    return _WordCache(definition)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """Split each document into pieces whose lengths are powers of two, so no sequence needs padding.

    ``tokenizer`` is the path of a ``tokenizers`` file; the driver reads it, and tasks get its text.
    A document's ids, followed by ``end_id``, are cut from the front into pieces of ``longest`` ids
    (a power of two) and then into the binary digits of what is left. Each piece is one sequence;
    ``in_batches`` buckets sequences of equal length and deals each bucket into batches.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``
    (also the bucket), ``doc_tokens``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset`` (0). A null or empty text has one piece, ``end_id``. Repeated
    rows are packed as often as they occur. Every document is handled where it was read: there is
    no shuffle, and no task holds more than a few texts.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = shared(docs.sparkSession, file.read())

    def pieces(batches):
        cache = _word_cache(definition.value)
        for batch in slices(batches):
            ids, sizes = cache.encode(batch["text"], end_id)
            rows, at = ([], [], [], [], []), 0
            for doc_id, size in zip(batch["doc_id"].to_pylist(), sizes.tolist()):
                start = 0
                while start < size:
                    length = min(longest, 1 << ((size - start).bit_length() - 1))
                    own = ids[at + start:at + start + length].astype("<u4").tobytes()
                    for column, value in zip(rows, (doc_id, start, length, size, own)):
                        column.append(value)
                    start += length
                at += size
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)],
                                             ["doc_id", "start", "length", "doc_tokens", "tokens"])

    return (map_batches(text_rows(docs), pieces, PIECE_SCHEMA)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))


def in_batches(pieces: DataFrame, batch_tokens: int = 1 << 19) -> DataFrame:
    """Bucket packed pieces by length and deal each bucket into batches, numbered in ``batch``.

    Pieces with the same ``length`` and ``batch`` make up one training batch of ``batch_tokens`` ids
    (at least one piece), a full rectangle without padding. A bucket can hold most of the corpus, so
    it is dealt separately for the pieces of each task that packed them; only the last batch of such
    a part may have fewer pieces. Keeps all rows and columns; an empty table stays empty.
    """
    task = F.shiftright("sequence_id", 33)  # the high bits of a sequence's id number the task that made it
    place = F.row_number().over(Window.partitionBy("length", task).orderBy("sequence_id")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("length")))
    return pieces.withColumn("batch", F.shiftleft(task, 33) + F.floor(place / size))


def write_batches(pieces: DataFrame, path: str, batch_tokens: int = 1 << 19) -> None:
    """Write packed pieces with one folder per length, the pieces of a batch next to each other."""
    (in_batches(pieces, batch_tokens).sortWithinPartitions("length", "batch", "sequence_id")
     .write.partitionBy("length").parquet(path))


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The layout of packed pieces with a checksum in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies after packing, and in which batch of its length."""
    return in_batches(piece_digests(pack_documents(read_table(spark, tables, "documents"), default_tokenizer())))
