"""Score texts with a hidden Markov language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.common import SPACED, map_batches, mix, slices, text_rows, word_hashes
from aerolith.session import materialize, read_table, scratch_path

#: The word that ends each text, among the hashes of the others.
END = np.uint64(0)
_GROUP = 1 << 18
_CHUNK = 1 << 24
_CHUNKS = "chunk long, doc_id array<long>, held_out array<boolean>, lengths array<long>, words binary, symbols binary"
_COUNTS = "chunk long, block int, words binary, counts binary"


class Model(NamedTuple):
    """Log-free parameters: ``start`` (states), ``move`` (states x states), ``emit`` (symbols x states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Totals(NamedTuple):
    """What all chunks share: ``start`` and ``move`` as in ``Model``, expected tokens by state, and whole numbers
    of training tokens (``size``) and distinct words (``kinds``)."""

    start: np.ndarray
    move: np.ndarray
    tokens: np.ndarray
    size: int
    kinds: int

    def unigram(self, n: np.ndarray) -> np.ndarray:
        """Smoothed probabilities of words counted ``n`` times; all unseen words share the last tenth of a count."""
        return (n + 0.1) / (self.size + 0.1 * (self.kinds + 1))

    def model(self, counts: np.ndarray, weight: float) -> Model:
        """Emissions as learned, smoothed by ``weight`` tokens of the word frequencies; no state knows more of unseen words."""
        n = np.rint(counts.sum(1))
        usual = self.unigram(n)[:, None]
        return Model(self.start, self.move, np.where(n[:, None] > 0, (counts + weight * usual) / (self.tokens + weight), usual))


def _width(model: Model) -> type:
    """The type of the symbols of a model."""
    return np.uint16 if len(model.emit) <= 1 << 16 else np.uint32


def _groups(batches, longest: int, width: type) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Texts cut into pieces of at most ``longest`` symbols, in groups that fit a cache.

    Yields a (time x piece) matrix of symbols, pieces by falling length; their lengths; and for
    each piece its text's number in the group, negative (``~number``) for all but a first piece.
    """
    def packed(pieces):
        pieces.sort(key=lambda p: -len(p[0]))
        lengths = np.array([len(p) for p, _ in pieces])
        matrix = np.zeros((lengths[0], len(pieces)), pieces[0][0].dtype)
        for i, (piece, _) in enumerate(pieces):
            matrix[:len(piece), i] = piece
        return matrix, lengths, [owner for _, owner in pieces]

    for batch in batches:
        pieces, size, text = [], 0, 0
        for raw in batch["symbols"].to_pylist():
            own = np.frombuffer(raw, width)
            pieces += [(own[k:k + longest], text if k == 0 else ~text) for k in range(0, len(own), longest)]
            text, size = text + 1, size + len(own)
            if size >= _GROUP:
                yield packed(pieces)
                pieces, size, text = [], 0, 0
        if pieces:
            yield packed(pieces)


def _expected_counts(batches, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of first states, moves and emissions by the forward-backward recursion."""
    states = len(model.start)
    start, move, emit = (x.astype(np.float32) for x in model)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros(emit.shape)
    for symbols, lengths, _ in _groups(batches, 256, _width(model)):
        steps = len(symbols)
        alive = np.searchsorted(-lengths, -np.arange(steps), side="left")  # pieces longer than t
        seen = [emit[symbols[t, :alive[t]]] for t in range(steps)]
        ahead, scale = [], []
        for t in range(steps):
            now = (start if t == 0 else ahead[-1][:alive[t]] @ move) * seen[t]
            scale.append(now.sum(1, keepdims=True))
            ahead.append(now / scale[-1])
        behind = np.ones((alive[-1], states), np.float32)
        for t in range(steps - 1, -1, -1):
            weight = ahead[t] * behind
            if t == 0:
                starts += weight.sum(0)
            else:
                back = seen[t] * behind / scale[t]
                moves += move * (ahead[t - 1][:alive[t]].T @ back)
                behind = np.ones((alive[t - 1], states), np.float32)
                behind[:alive[t]] = back @ move.T
            seen[t] = weight
        flat, weights = np.concatenate([symbols[t, :alive[t]] for t in range(steps)]), np.concatenate(seen)
        for k in range(states):
            emits[:, k] += np.bincount(flat, weights[:, k], len(emits))
    return starts, moves, emits


def _log_likelihoods(batches, model: Model, piece: int = 128) -> Iterator[pa.RecordBatch]:
    """Exact log10 likelihood of each text by the scaled forward recursion.

    The recursion is a product of matrices, so the pieces of long texts are multiplied side by
    side, each for every state it may begin in, and then joined in order.
    """
    states = len(model.start)
    for batch in batches:
        scores = []
        for symbols, lengths, owners in _groups([batch], piece, _width(model)):
            alive = np.searchsorted(-lengths, -np.arange(len(symbols)), side="left")
            first = np.array(owners) >= 0
            now = np.where(first[:, None, None], np.eye(states), model.move) * model.emit[symbols[0]][:, None, :]
            logs = np.zeros(len(owners))
            for t in range(1, len(symbols)):
                n = alive[t]
                now[:n] = (now[:n].reshape(-1, states) @ model.move).reshape(n, states, states)
                now[:n] *= model.emit[symbols[t, :n]][:, None, :]
                if t % 16 == 0:
                    scale = now[:n].sum((1, 2))
                    now[:n] /= scale[:, None, None]
                    logs[:n] += np.log10(scale)
            texts = first.sum()
            ahead, total = np.tile(model.start, (texts, 1)), np.zeros(texts)
            order = [[] for _ in range(texts)]
            for i in range(len(owners)):  # equal lengths keep their order, and a text's last piece is its shortest
                order[owners[i] if owners[i] >= 0 else ~owners[i]].append(i)
            for k in range(max(map(len, order))):
                who = np.array([j for j, own in enumerate(order) if len(own) > k])
                at = np.array([order[j][k] for j in who])
                step = np.einsum("ij,ijk->ik", ahead[who], now[at])
                scale = step.sum(1)
                ahead[who], total[who] = step / scale[:, None], total[who] + np.log10(scale) + logs[at]
            scores += total.tolist()
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64())], ["row", "model_score"])


def _squeezed(values: np.ndarray) -> bytes:
    """Whole numbers without loss in little space: byte plane by byte plane, as high bytes vary less."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _restored(raw: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _squeezed_words(words: np.ndarray) -> bytes:
    """Sorted words by their distances."""
    return _squeezed(np.diff(words, prepend=np.uint64(0)))


def _restored_words(raw: bytes) -> np.ndarray:
    return np.cumsum(_restored(raw, np.uint64), dtype=np.uint64)


def _packed(counts: np.ndarray, n: np.ndarray) -> bytes:
    """Expected counts (words x states) as 16-bit shares of the states, and whole counts ``n`` in four 16-bit parts.

    The first state's share is what the others leave, so it isn't stored.
    """
    shares = np.rint(counts / np.maximum(counts.sum(1), 1e-9)[:, None] * 65535).astype(np.uint16)
    parts = n.astype(np.uint64).view(np.uint16).reshape(-1, 4)
    return _squeezed(np.concatenate((shares.T[1:].ravel(), parts.T.ravel())))


def _unpacked(raw: bytes, states: int) -> np.ndarray:
    halves = _restored(raw, np.uint16)
    size = len(halves) // (states + 3)
    others = halves[:size * (states - 1)].reshape(states - 1, size).T.astype(np.float64)
    shares = np.column_stack((np.maximum(65535 - others.sum(1), 0), others))
    n = np.ascontiguousarray(halves[size * (states - 1):].reshape(4, size).T).view(np.uint64).ravel()
    return shares * (n / np.maximum(shares.sum(1), 1))[:, None]


def _chunks(batches) -> Iterator[pa.RecordBatch]:
    """Neighbouring texts as numbers into the sorted list of their distinct words."""
    for batch in slices(batches, _CHUNK):
        hashes, bounds = word_hashes(batch["text"].to_pylist(), SPACED)
        words, symbols = np.unique(np.insert(hashes, bounds[1:], END), return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch["row"][0].as_py()], pa.int64()), pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
             pa.array([batch["held_out"].to_pylist()], pa.list_(pa.bool_())),
             pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())),
             pa.array([_squeezed_words(words)], pa.binary()),
             pa.array([_squeezed(symbols.astype(np.uint32))], pa.binary())],
            ["chunk", "doc_id", "held_out", "lengths", "words", "symbols"])


def _texts(chunk: dict, model: Model) -> list[bytes]:
    symbols, ends = _restored(chunk["symbols"], np.uint32).astype(_width(model)), np.cumsum(chunk["lengths"])
    return [symbols[end - size:end].tobytes() for end, size in zip(ends, chunk["lengths"])]


def _contribution(chunk: dict, model: Model, bits: int) -> pa.Table:
    """A chunk's expected counts, cut by the high ``bits`` of the words, and in block -1 those that concern no word.

    Words of held-out texts count nothing, but are listed, so that their counts come back.
    """
    words = _restored_words(chunk["words"])
    texts = [t for t, held in zip(_texts(chunk, model), chunk["held_out"]) if not held]
    starts, moves, emits = _expected_counts([{"symbols": pa.array(texts, pa.binary())}], model)
    n = np.bincount(np.frombuffer(b"".join(texts), _width(model)), minlength=len(words))
    blocks = (words >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
    parts = list(zip(cuts, np.append(cuts[1:], len(words))))
    rest = np.concatenate((starts, moves.ravel(), emits.sum(0)))
    return pa.table({"chunk": pa.array([chunk["chunk"]] * (len(parts) + 1), pa.int64()),
                     "block": pa.array([-1] + [int(blocks[a]) for a, _ in parts], pa.int32()),
                     "words": pa.array([b""] + [_squeezed_words(words[a:b]) for a, b in parts], pa.binary()),
                     "counts": pa.array([rest.tobytes()] + [_packed(emits[a:b], n[a:b]) for a, b in parts], pa.binary())})


def _added(table: pa.Table, states: int) -> pa.Table:
    """Add the counts of one block over all chunks, and address the sums to each chunk that has the word.

    What is for the driver has the chunk -1: the sums of block -1, and the number of trained words of other blocks.
    """
    block, raw = table["block"][0].as_py(), table["counts"].to_pylist()
    if block < 0:
        chunks, sums = [-1], [sum(np.frombuffer(x) for x in raw).tobytes()]
    else:
        lists = [_restored_words(x) for x in table["words"].to_pylist()]
        words, place = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.concatenate([_unpacked(x, states) for x in raw])
        total = np.stack([np.bincount(place, counts[:, k], len(words)) for k in range(states)], axis=1)
        ends = np.cumsum([len(x) for x in lists])
        chunks = [-1] + table["chunk"].to_pylist()
        sums = [np.float64((total.sum(1) > 0.5).sum()).tobytes()]
        n = np.rint(total.sum(1))
        sums += [_packed(total[at], n[at]) for at in (place[end - len(x):end] for end, x in zip(ends, lists))]
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "block": pa.array([block] * len(chunks), pa.int32()),
                     "words": pa.array([b""] * len(chunks), pa.binary()), "counts": pa.array(sums, pa.binary())})


def _own_counts(sums: pa.Table, states: int) -> np.ndarray:
    """The counts of a chunk's words, in their order."""
    return np.concatenate([_unpacked(x, states) for x in sums.sort_by("block")["counts"].to_pylist()])


def _first_model(words: np.ndarray, states: int) -> Model:
    """A start for training in which each word leans to states by its hash; word frequencies don't matter to it yet."""
    keys = mix(np.arange(1, states + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    lean = 0.5 + (mix(words[:, None] ^ keys) >> np.uint64(11)) * 2.0 ** -53
    return Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), lean)


def train(chunks: DataFrame, states: int, rounds: int, weight: float) -> tuple[DataFrame, Totals]:
    """Baum-Welch over the texts of ``chunks`` that aren't held out, with emissions for every word.

    Each round, every chunk computes expected counts under the present model. They are added word
    by word in Spark, and each chunk gets back the sums of its own words, so no task and not the
    driver ever holds the whole vocabulary. Returns these sums and the totals. Training cuts texts
    into pieces of 256 symbols; scoring doesn't.
    """
    spark, old = chunks.sparkSession, None
    lengths = F.expr("aggregate(zip_with(lengths, held_out, (n, held) -> if(held, 0L, n)), 0L, (total, n) -> total + n)")
    number, size = chunks.agg(F.count("*"), F.coalesce(F.sum(lengths), F.lit(0))).first()
    bits = max(6, (number // 4).bit_length())

    def first(batches):
        for batch in batches:
            for chunk in batch.to_pylist():
                model = _first_model(_restored_words(chunk["words"]), states)
                yield from _contribution(chunk, model, bits).to_batches()

    sent = map_batches(chunks, first, _COUNTS)
    for k in range(rounds):
        path = scratch_path(spark, "word-sums")
        sent.groupBy("block").applyInArrow(lambda table: _added(table, states), _COUNTS).write.parquet(path)
        sums = spark.read.schema(_COUNTS).parquet(path)
        own = sums.where("chunk = -1").select("block", "counts").collect()
        rest = sum((np.frombuffer(bytes(r.counts)) for r in own if r.block < 0), np.zeros(states * (states + 2)))
        start, move = rest[:states] + 0.1, rest[states:-states].reshape(states, states) + 0.1
        totals = Totals(start / start.sum(), move / move.sum(1, keepdims=True), rest[-states:], size,
                        int(sum(np.frombuffer(bytes(r.counts))[0] for r in own if r.block >= 0)))
        sums = sums.where("chunk >= 0")

        def again(chunk: pa.Table, sums: pa.Table) -> pa.Table:
            return _contribution(chunk.to_pylist()[0], totals.model(_own_counts(sums, states), weight), bits)

        sent = chunks.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(again, _COUNTS)
        if old:  # the sums of the round before, written above
            place = spark._jvm.org.apache.hadoop.fs.Path(old)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        old = path
        spark._jvm.System.gc()  # lets Spark drop the shuffle files of past rounds
    return sums, totals


def language_model_scores(docs: DataFrame, held_out: str, states: int = 8, rounds: int = 5,
                          weight: float = 10.0) -> DataFrame:
    """Score every text with a hidden Markov model trained on the texts that aren't held out.

    ``held_out`` is a boolean SQL expression over ``doc_id``. Tokens are runs of anything but ASCII
    white space, A-Z lower-cased, and one end per text. Every word of the training texts has
    emission probabilities of its own in each state, learned in ``rounds`` (one at least) and
    smoothed by ``weight`` tokens of the word frequencies. Words that training never saw are equally
    likely in all states.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies), ``score``
    (log10 probability by the model). A null or empty text is one end. Without training texts
    both scores rest on smoothing alone. A null ``doc_id`` counts as held out.
    """
    spark = docs.sparkSession
    rows = text_rows(docs).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(True)))
    chunks = materialize(map_batches(rows, _chunks, _CHUNKS), spark, "chunks")
    sums, totals = train(chunks, states, rounds, weight)

    def score(chunk: pa.Table, sums: pa.Table) -> pa.Table:
        chunk, counts = chunk.to_pylist()[0], _own_counts(sums, states)
        model, n = totals.model(counts, weight), np.rint(counts.sum(1))
        texts = _texts(chunk, model)
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["row", "symbols"])
        scores = pa.Table.from_batches(_log_likelihoods([batch], model))["model_score"]
        base, own = np.log10(totals.unigram(n)), [np.frombuffer(t, _width(model)) for t in texts]
        return pa.table({
            "doc_id": pa.array(chunk["doc_id"], pa.int64()), "held_out": pa.array(chunk["held_out"], pa.bool_()),
            "n_tokens": pa.array(chunk["lengths"], pa.int64()),
            "n_known": pa.array([int((n[t] > 0).sum()) for t in own], pa.int64()),
            "train_tokens": pa.array([totals.size] * len(own), pa.int64()),
            "base_score": pa.array([float(base[t].sum()) for t in own], pa.float64()), "score": scores})

    return chunks.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each document is for a model trained on nine tenths of them."""
    return language_model_scores(read_table(spark, tables, "documents"), "crc32(cast(doc_id AS string)) % 10 = 0")
