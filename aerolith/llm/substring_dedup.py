"""Remove every long byte string that stands anywhere else, with sorted suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.common import (BLOCK_SCHEMA, counted_blocks, hash_filter, map_batches, maybe_in, merge_blocks, mix,
                                 shared, slices, text_rows)
from aerolith.session import by_shuffle, materialize, read_table

_BLOCK_BITS, _FILTER_BITS = 12, 26
_SEGMENT, _LONGEST_RUN = 1 << 19, 1 << 12
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_KEYS = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.concatenate(([np.uint64(1)], np.full(_SEGMENT + (1 << 12), _BASE, np.uint64))), dtype=np.uint64)
_INVERSE = np.cumprod(np.concatenate(([np.uint64(1)], np.full(_SEGMENT + (1 << 12), pow(_BASE, -1, 2**64), np.uint64))),
                      dtype=np.uint64)


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes in ``data`` (no longer than a segment and a bit)."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_KEYS[data] * _POWERS[:len(data)], dtype=np.uint64)))
    count = len(data) - size + 1
    return mix((sums[size:] - sums[:count]) * _INVERSE[:count])


def _runs(text: bytes, size: int, lead: int) -> Iterator[tuple[int, int, int, bool]]:
    """Neighbouring starts of ``size``-byte strings with the same leading part.

    The leading part of a string is its run of ``lead`` bytes with the least hash. Equal strings
    have equal leading parts wherever they stand, so they can meet under that hash. Yields the
    first start, the number of starts, the hash, and whether the stretch has that part twice.
    """
    for begin in range(0, len(text) - size + 1, _SEGMENT):
        data = np.frombuffer(text, np.uint8)[begin:begin + _SEGMENT + size - 1]
        width, window = 1, size - lead + 1
        least = _rolling(data, lead) & ~_PLACE
        least |= np.arange(len(least), dtype=np.uint64)  # of equal hashes, the first place is the least
        while width * 2 <= window:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < window:
            least = np.minimum(least[:len(least) - window + width], least[window - width:])
        places, hashes = least & _PLACE, least & ~_PLACE
        cuts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        ends = np.append(cuts[1:], len(least))
        twice = places[cuts] != places[ends - 1]
        for a, b, h, t in zip(cuts.tolist(), ends.tolist(), hashes[cuts].tolist(), twice.tolist()):
            for k in range(a, b, _LONGEST_RUN):
                yield begin + k, min(_LONGEST_RUN, b - k), h, t


def _repeated_starts(bodies: list[bytes], size: int) -> np.ndarray:
    """Which ``size``-byte strings of ``bodies`` occur more than once, by multikey quicksort of their suffixes.

    Suffixes are sorted by 8 bytes at a time, and only those that tie with another go on to the
    next 8. After 48 equal bytes the hash of the whole string is the last key.
    """
    buffer = np.frombuffer(b"".join(bodies) + bytes(8), np.uint8)
    words = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,))
    lengths = np.array([len(b) for b in bodies])
    counts, begins = lengths - size + 1, np.cumsum(lengths) - lengths
    alive = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    group = np.zeros(len(alive), np.int64)
    for depth in range(0, 56, 8):
        if depth < 48:
            key = words[alive + depth].astype(np.uint64)
        else:
            whole = np.empty(len(buffer), np.uint64)
            for at in range(0, len(buffer) - size + 1, _SEGMENT):
                part = _rolling(buffer[at:at + _SEGMENT + size - 1], size)
                whole[at:at + len(part)] = part
            key = whole[alive]
        order = np.argsort(key) if depth == 0 else np.lexsort((key, group))
        alive, key, group = alive[order], key[order], group[order]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])))[:len(alive)]
        group = np.cumsum(new)
        ties = np.bincount(group)[group] > 1 if len(group) else new
        alive, group = alive[ties], group[ties]
    return np.sort(alive)


def _compare(size: int, most_bytes: int):
    """Sort the suffixes of the strings in one range of leading parts, and tell which parts repeat."""
    def settle(names: list[tuple], bodies: list[bytes]) -> pa.RecordBatch:
        found, ends = _repeated_starts(bodies, size), np.cumsum([len(b) for b in bodies])
        owner = np.searchsorted(ends, found, side="right")
        first = np.flatnonzero((np.diff(found, prepend=-size - 1) > size) | (np.diff(owner, prepend=-1) > 0))
        last = np.append(first[1:], len(found))[:len(first)] - 1
        begins = [int(ends[o]) - len(bodies[o]) for o in owner[first].tolist()]
        columns = (*([names[o][k] for o in owner[first].tolist()] for k in (0, 1)),
                   [a - at for a, at in zip(found[first].tolist(), begins)],
                   [b - at + size for b, at in zip(found[last].tolist(), begins)])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 2)],
                                          ["high", "low", "from", "to"])

    def run(batches):
        names, bodies, held, last = [], [], 0, None
        for batch in batches:
            for *lead, high, low, body in zip(*(batch[c].to_pylist() for c in ("lead", "i", "j", "high", "low", "body"))):
                if held > most_bytes and lead != last:
                    yield settle(names, bodies)
                    names, bodies, held = [], [], 0
                names.append((high, low))
                bodies.append(body)
                held, last = held + len(body), lead
        if names:
            yield settle(names, bodies)
    return run


def remove_repeated_strings(docs: DataFrame, size: int = 400, lead: int = 100, part_rows: int = 20_000) -> DataFrame:
    """Cut every byte that a ``size``-byte string covers which also starts anywhere else, in any text.

    1. Each ``size``-byte string has a leading part: of its runs of ``lead`` bytes the one with the
       least hash. Leading parts are counted over the corpus, and strings whose leading part no
       other place has drop out.
    2. What remains are short stretches of text. Equal stretches repeat as a whole; two of each per
       partition are enough to know. Where one leading part has different stretches, Spark samples
       splitters and deals these to ranges of leading parts, and each range sorts its suffixes by
       multikey quicksort. Equal leading parts never lie on two sides of a splitter, so no
       comparison is lost at a boundary.
       A leading part with more than ``part_rows`` stretches is dealt into parts, and each pair of
       parts is compared by itself, so no task has to hold all of them.
    3. Repeated strings are cut from the texts that have them.

    Strings are judged on the input, so all occurrences go, the first one too. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``text`` (the remaining bytes), ``text_sha256`` of them, ``removed`` (array of ``start`` and ``end`` in bytes).
    Null texts count as empty; texts below ``size`` bytes lose nothing. Repeated rows are
    occurrences of their own.
    """
    spark = docs.sparkSession

    def leads(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([h for part in slices([batch]) for text in part["text"].to_pylist()
                         for _, _, h, twice in _runs(text, size, lead) for _ in range(1 + twice)], np.uint64)

    blocks = map_batches(text_rows(docs), counted_blocks(leads, _BLOCK_BITS, short=True), BLOCK_SCHEMA)
    repeated = materialize(merge_blocks(blocks, 2, _BLOCK_BITS, short=True), spark, "leading-parts")
    bitmap = shared(spark, hash_filter(repeated, "fp", _FILTER_BITS))
    stretch = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lead", pa.int64()),
                                  ("high", pa.int64()), ("low", pa.int64()), ("times", pa.int32()), ("twice", pa.bool_())]))

    def suspects(text: bytes) -> list[tuple]:
        """The stretches whose leading part may stand elsewhere."""
        found = list(_runs(text, size, lead))
        keep = maybe_in(bitmap.value, np.array([h for _, _, h, _ in found], np.uint64), _FILTER_BITS) if found else []
        return [one for one, maybe in zip(found, keep) if maybe]

    def scan(batches):
        sent = {}
        for batch in slices(batches, 1 << 21):
            places, texts, rows = [], [], []
            for place, text in enumerate(batch["text"].to_pylist()):
                own = []
                for start, n, h, twice in suspects(text):
                    name = xxhash.xxh3_128_digest(text[start:start + n + size - 1])
                    times = sent[name] = min(3, sent.get(name, 0) + 1)
                    own.append({"start": start, "length": n + size - 1, "lead": h - 2**63,
                                "high": int.from_bytes(name[:8], "big", signed=True),
                                "low": int.from_bytes(name[8:], "big", signed=True), "times": times, "twice": twice})
                if own:
                    places.append(place)
                    texts.append(text)
                    rows.append(own)
            at = pa.array(places, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"].take(at), batch["doc_id"].take(at), pa.array(texts, pa.binary()),
                                              pa.array(rows, stretch)], ["row", "doc_id", "text", "stretches"])

    def result(ids: pa.Array, sizes: list, texts: list, removed: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(texts, pa.binary()),
             pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["doc_id", "n_bytes", "text", "text_sha256", "removed"])

    def untouched(batches):
        """The texts that ``scan`` leaves out, read again rather than written in between."""
        for batch in slices(batches, 1 << 21):
            kept = [(i, t) for i, t in enumerate(batch["text"].to_pylist()) if not suspects(t)]
            texts = [t for _, t in kept]
            yield result(batch["doc_id"].take(pa.array([i for i, _ in kept], pa.int64())), [len(t) for t in texts], texts,
                         [[] for _ in texts])

    scanned = materialize(map_batches(
        text_rows(docs), scan, "row long, doc_id long, text binary, stretches array<"
        "struct<start int, length int, lead long, high long, low long, times int, twice boolean>>"), spark, "stretches")
    places = scanned.select("row", F.inline("stretches"))
    known = places.where("times < 3")
    whole = (known.groupBy("high", "low").agg(F.count("*").alias("n"), F.first("length").alias("to")).where("n > 1")
             .select("high", "low", F.lit(0).alias("from"), "to"))
    name = F.struct("high", "low")
    mixed = (known.groupBy("lead").agg(F.min(name).alias("one"), F.max(name).alias("other"), F.max("twice").alias("twice"),
                                       F.count("*").alias("n"))
             .where("one != other OR twice").select("lead", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))
    mixed = materialize(mixed, spark, "mixed-parts")
    chosen = (known.where("times = 1").join(by_shuffle(mixed.select("lead")), "lead").groupBy("high", "low")
              .agg(F.first("row").alias("row")))
    spots = shared(spark, hash_filter(chosen.select(F.col("low").bitwiseXOR(F.shiftleft("row", 38)).alias("spot")),
                                      "spot", _FILTER_BITS))

    def bodies(batches):
        """The chosen stretches, cut from their texts where these were written, so that no whole text is shuffled.

        A few others may pass the filter too: a second copy or a part without rivals, which change no result.
        """
        for batch in slices(batches, 1 << 21):
            found, texts = batch["stretches"].flatten(), batch["text"].to_pylist()
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(batch["stretches"]).to_numpy())
            spot = found.field("low").to_numpy() ^ (batch["row"].to_numpy() << 38)[owner]
            first = found.field("times").to_numpy() == 1
            keep = np.flatnonzero(first & maybe_in(spots.value, spot.view(np.uint64), _FILTER_BITS))
            kept = found.take(pa.array(keep))
            places = zip(owner[keep].tolist(), kept.field("start").to_pylist(), kept.field("length").to_pylist())
            body = [texts[o][a:a + n] for o, a, n in places]
            yield pa.RecordBatch.from_arrays([*(kept.field(c) for c in ("lead", "high", "low")), pa.array(body, pa.binary())],
                                             ["lead", "high", "low", "body"])

    crowded = mixed.where("parts > 1")  # one row for more than part_rows stretches
    own, other = F.pmod(F.col("low"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (map_batches(scanned.select("row", "text", "stretches"), bodies, "lead long, high long, low long, body binary")
             .join(F.broadcast(crowded), "lead", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("lead", "high", "low", "body", own.alias("own"), other.alias("other"))
             .select("lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "high", "low", "body"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    cuts = map_batches(dealt.repartitionByRange(ranges, "lead", "i", "j").sortWithinPartitions("lead", "i", "j"),
                       _compare(size, 1 << 22), "high long, low long, from int, to int")
    cuts = materialize(cuts.union(whole).distinct(), spark, "repeated-strings")
    spans = (places.select("row", "start", "high", "low").join(by_shuffle(cuts), ["high", "low"])
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("start"),
                                                                     (F.col("start") + F.col("to")).alias("end"))))
                                 .alias("spans")))
    span = "array<struct<start:int,end:int>>"

    def cut(batches):
        for batch in batches:
            whole, texts, removed = batch["text"].to_pylist(), [], []
            for text, spans in zip(whole, batch["spans"].to_pylist()):
                merged = []
                for s in spans or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                if merged:
                    bounds = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                texts.append(text)
                removed.append(merged)
            yield result(batch["doc_id"], [len(t) for t in whole], texts, removed)

    schema = f"doc_id long, n_bytes long, text binary, text_sha256 string, removed {span}"
    touched = scanned.select("row", "doc_id", "text").join(by_shuffle(spans), "row", "left").drop("row")
    return map_batches(touched, cut, schema).union(map_batches(text_rows(docs), untouched, schema))


def documents_without_copied_strings(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document stand elsewhere too, and the rest with its digest.

    Where a cut parts a character, ``text`` has a replacement character; the digest is that of the bytes.
    """
    found = remove_repeated_strings(read_table(spark, tables, "documents"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.col("text_sha256").alias("kept_sha256"), F.make_valid_utf8(F.col("text").cast("string")).alias("text"))
