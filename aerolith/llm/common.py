"""Shared steps of the text operators: bulk word hashing, counted hash blocks, bounded filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import ship_package

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Lower-case A-Z and turn the other white space (tab to carriage return) into spaces.
SPACED = bytes.maketrans(_UPPER + b"\t\n\v\f\r", _LOWER + b"     ")
#: Lower-case A-Z and turn every ASCII byte that is neither letter nor digit into a space.
ALPHANUMERIC = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                     for b in range(256))

_BYTE_KEYS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_KEYS[32] = 0
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_SEGMENT = 1 << 19


def text_rows(docs: DataFrame, *more: str) -> DataFrame:
    """``row`` (unique within one evaluation), ``doc_id``, ``text`` as bytes (null: empty) and ``more``."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[bytes], table: bytes, prefixes: tuple[int, ...] = ()) -> tuple:
    """64-bit hashes of the words of ``texts``, and where the words of each text begin and end.

    ``table`` translates bytes so that words are what spaces part. Returns ``(hashes, bounds)``,
    the words of text ``i`` being ``hashes[bounds[i]:bounds[i + 1]]``. With ``prefixes``, the
    hashes have one more axis: the whole word, then its first n bytes for each n (0 when the
    word is not longer than n). The work goes on in segments, so one huge text needs little memory.
    """
    joined = b" ".join(texts).translate(table) + b" "
    at, found, begins = 0, [], []
    while at < len(joined):
        to = joined.rfind(b" ", at, at + _SEGMENT) + 1 or joined.find(b" ", at) + 1
        part = np.frombuffer(joined, np.uint8, to - at, at)
        inside = part != 32
        edge = inside.copy()
        edge[1:] &= ~inside[:-1]
        starts = np.flatnonzero(edge)
        if len(starts):
            lengths = np.diff(np.append(starts, len(part)))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
            keyed = _BYTE_KEYS[part[starts[0]:]] * _POWERS[place & 4095]
            whole = mix(np.add.reduceat(keyed, starts - starts[0]))
            if prefixes:
                ends = np.add.reduceat(inside[starts[0]:], starts - starts[0], dtype=np.int64)
                columns, sums = [whole], np.concatenate(([np.uint64(0)], np.cumsum(keyed, dtype=np.uint64)))
                first = starts - starts[0]
                for n in prefixes:
                    cut = sums[np.minimum(first + n, len(keyed))] - sums[first]
                    columns.append(np.where(ends > n, mix(cut + np.uint64(n)), np.uint64(0)))
                whole = np.stack(columns, axis=1)
            found.append(whole)
            begins.append(starts + at)
        at = to
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    if not found:
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(begins), firsts)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * np.uint64(0x100000001B3) + hashes[k:k + size]
    return mix(out)


# ---- counted hash blocks: sorted 64-bit values with counts, merged without loss -------------------

BLOCK_SCHEMA = "block int, remainders binary, counts binary"


def counted_blocks(fingerprints: Callable, block_bits: int, short: bool = False, flush: int = 1 << 23) -> Callable:
    """A ``mapInArrow`` function that builds one counting quotient filter per partition.

    ``fingerprints`` gives the 64-bit values of a batch. Their high ``block_bits`` name the block;
    within a block the remaining bits stand sorted, each distinct remainder once, with its count.
    With ``short`` only 32 bits of the remainder are kept, for counts that may be a little too
    high. A filter is emitted whenever ``flush`` values are held, so memory stays bounded.
    """
    left = np.uint64(block_bits)

    def build(values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(values)
        if short:
            found = found >> np.uint64(32 - block_bits) << np.uint64(32 - block_bits)
        found, counts = np.unique(found, return_counts=True)
        remainders = (found << left >> np.uint64(32)).astype(np.uint32) if short else found << left >> left
        narrow = np.minimum(counts, 255).astype(np.uint8) if short else counts.astype(np.uint32)
        blocks = (found >> np.uint64(64 - block_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        rows = list(zip(cuts, np.append(cuts[1:], len(found))))
        for k in range(0, len(rows), 256):
            part = rows[k:k + 256]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(blocks[a]) for a, _ in part], pa.int32()),
                pa.array([remainders[a:b].tobytes() for a, b in part], pa.binary()),
                pa.array([narrow[a:b].tobytes() for a, b in part], pa.binary())],
                ["block", "remainders", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(fingerprints(batch))
            size += len(held[-1])
            if size >= flush:
                yield from build(held)
                held, size = [], 0
        if size:
            yield from build(held)
    return run


def merge_blocks(blocks: DataFrame, least: int, block_bits: int, short: bool = False) -> DataFrame:
    """Merge filters block by block; returns ``fp`` and ``n`` of fingerprints counted ``least`` times or more.

    A block receives each distinct fingerprint at most once per partition of the input, so a
    value that a third of all rows share adds one entry per partition.
    """
    def merge(table: pa.Table) -> pa.Table:
        stored = np.uint32 if short else np.uint64
        values = np.concatenate([np.frombuffer(x, stored) for x in table["remainders"].to_pylist()]).astype(np.uint64)
        values = values << np.uint64(32 - block_bits) if short else values
        values |= np.uint64(table["block"][0].as_py()) << np.uint64(64 - block_bits)
        counts = np.concatenate([np.frombuffer(x, np.uint8 if short else np.uint32) for x in table["counts"].to_pylist()])
        order = np.argsort(values, kind="stable")  # the inputs are sorted runs, which a merging sort joins
        values, counts = values[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        total = np.add.reduceat(counts, first)
        keep = total >= least
        return pa.table({"fp": values[first][keep].view(np.int64), "n": total[keep]})

    ship_package(blocks.sparkSession)
    return blocks.groupBy("block").applyInArrow(merge, "fp long, n long")


# ---- bounded filters ------------------------------------------------------------------------------

def hash_filter(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` bits marking the high bits of each 64-bit value in ``column``.

    Its size doesn't depend on the data, so it may be sent to every task. It can only answer
    "surely absent" or "perhaps present"; users check the rest exactly.
    """
    slot = F.shiftrightunsigned(F.col(column), 64 - bits) + 1
    rows = (df.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")).collect())
    out = np.zeros(max(1, 1 << (bits - 15)) * 4096, np.uint8)
    for bucket, bitmap in rows:
        out[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bytes(bitmap), np.uint8)
    return out


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which ``hashes`` the bitmap of ``hash_filter`` doesn't rule out."""
    slot = hashes >> np.uint64(64 - bits)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def shared(spark: SparkSession, value):
    """Send a value of bounded size to the executors once."""
    return spark.sparkContext.broadcast(value)
