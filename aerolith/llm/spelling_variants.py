"""Group spelling variants of words with an index of variable-length grams."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.common import map_batches, mix, shared, slices, text_rows
from aerolith.session import materialize, read_table

#: Runs of Latin letters, with those of the Latin-1 block.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_SHORTEST, _LONGEST = 2, 6
_HELD_WORDS = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


# ---- words ----------------------------------------------------------------------------------------

def word_counts(docs: DataFrame, damage=None) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs, A-Z lower-cased.

    ``damage(doc_id, word)`` may change the words of a document. Words are counted within each task
    first, so a very common word crosses the shuffle a few times per task.
    """
    def count(batches):
        held = Counter()
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = Counter(LETTERS.findall(text.lower().decode(errors="replace")))
                if damage:
                    for word, n in own.items():
                        held[damage(doc_id, word)] += n
                else:
                    held.update(own)
            if len(held) > _HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                                 ["word", "n"])
                held = Counter()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                             ["word", "n"])

    return (map_batches(text_rows(docs).select("doc_id", "text"), count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def drop_one_letter(doc_id: int | None, word: str) -> str:
    """Leave a letter out of about one in 31 words, always the same one for a document and word."""
    h = zlib.crc32(word.encode(), zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode()))
    if h % 31:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


# ---- variable-length grams ------------------------------------------------------------------------

def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words one after another, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64),
            np.array([len(w) for w in words], np.int64))


def _gram_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length from 1 to ``longest``, the hash of the gram that begins at each place."""
    padded, hashes, total = np.append(codes, np.zeros(longest, np.uint64)), [], np.zeros(len(codes), np.uint64)
    for k in range(longest):
        total = total * _FACTOR + padded[k:k + len(codes)] + np.uint64(1)
        hashes.append(mix(total + np.uint64(k)))
    return hashes


def _sums(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([np.uint64(0)], np.cumsum(keys, dtype=np.uint64)))


def _grams(codes: np.ndarray, last: np.ndarray, longest: np.ndarray, known: np.ndarray) -> tuple:
    """Cut words into variable-length grams.

    From each place the gram grows while it is in the dictionary of frequent grams (``known``, sorted), up to
    ``longest`` letters and the end of the word (``last``). Grams inside another are left out. Returns, for
    each that is left, its begin, end and hash, whether it is frequent, and whether only the word's end stopped it.
    """
    place, hashes = np.arange(len(codes)), _gram_hashes(codes, int(longest.max()))
    end, gram = place + 1, hashes[0].copy()
    growing, frequent = np.ones(len(codes), bool), np.zeros(len(codes), bool)
    for k in range(_SHORTEST, len(hashes) + 1):
        growing &= (place + k <= last) & (k <= longest)
        end[growing], gram[growing] = place[growing] + k, hashes[k - 1][growing]
        frequent[growing] = (known[np.searchsorted(known[:-1], gram)] == gram)[growing]
        growing &= frequent
    reach = np.maximum.accumulate(np.concatenate(([0], end[:-1])))
    kept = np.flatnonzero((end > reach) & (end - place >= _SHORTEST))
    return kept, end[kept], gram[kept], frequent[kept], ((end == last) & (end - place < longest))[kept]


def _lookups(words: list[str], longest: np.ndarray, edit: str, known: np.ndarray) -> tuple:
    """Under which keys to look up each word so that no word is missed from which one ``edit`` parts it.

    An edit at place ``i`` can only affect grams whose last letter is at ``i .. i + longest - 1`` (one less
    for an insertion). Both words have all others, so the list of a gram before the edit and that of one
    behind it hold both words. Of rare grams on one side always the same is taken, which most places of
    the edit then share; without rare ones it is the nearest. The two lists are merged beforehand: a key
    stands for both grams, and for all that lies before the one and behind the other, which is the same
    in both words too. Returns the numbers of the words and their keys.
    """
    codes, lengths = _letters(words)
    starts, stops, numbers = np.cumsum(lengths) - lengths, np.cumsum(lengths), np.arange(len(words))
    word = np.repeat(numbers, lengths)
    place, first, last = np.arange(len(codes)), starts[word], stops[word]
    begin, end, gram, frequent, cut_short = _grams(codes, last, longest[word], known)
    size, own = len(begin), word[begin]
    order = np.lexsort((begin, gram))
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)

    # The gram to take up to each letter, and from each letter on. Ranks are shifted by word, so that none passes on.
    none, shift = 2 * size, word * (2 * size + 1)
    before, after = none - shift, none + shift
    before[end - 1] = np.where(frequent, size + np.arange(size)[::-1], rank) - shift[begin]
    after[end - 1] = np.where(frequent, size + np.arange(size), rank) + shift[begin]
    before = np.minimum.accumulate(before) + shift
    after = np.minimum.accumulate(after[::-1])[::-1] - shift

    owner, at, reach, stopped = word, place, longest[word], np.zeros(len(words), np.int64)
    if edit == "insertion":  # also behind the last letter, where a gram that the word's end cut short would grow on
        owner, at = np.concatenate((word, numbers)), np.concatenate((place, stops))
        reach = longest[owner] - 1
        stopped[own[cut_short]] = 1
    to, since = at - 1 - np.where(at == stops[owner], stopped[owner], 0), at + reach
    left = np.where(to >= starts[owner], before[np.maximum(to, 0)], none)
    right = np.where(since < stops[owner], after[np.minimum(since, len(codes) - 1)], none)
    owner, left, right = np.unique(np.stack((owner, left, right)), axis=1)

    left_end = end[np.concatenate((order, np.arange(size)[::-1], [0]))[left]]
    right_begin = end[np.concatenate((order, np.arange(size), [size - 1]))[right]] - longest[owner]
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _FACTOR, np.uint64), dtype=np.uint64)
    from_start, to_end = _sums(mix(codes) * powers[place - first]), _sums(mix(codes) * powers[last - place])
    head = mix(from_start[left_end] - from_start[starts[owner]] + (left_end - starts[owner]).astype(np.uint64))
    tail = ~mix(to_end[stops[owner]] - to_end[right_begin] + (stops[owner] - right_begin).astype(np.uint64))
    return owner, mix(np.where(left < none, head, np.uint64(0))) + np.where(right < none, tail, np.uint64(0))


def _dictionary(words: DataFrame, most_grams: int) -> np.ndarray:
    """Hashes of the frequent grams of ``words`` in order, at most ``most_grams`` of each length."""
    def count(batches):
        for batch in batches:
            codes, lengths = _letters(batch["word"].to_pylist())
            left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
            hashes = _gram_hashes(codes, _LONGEST)
            found = np.concatenate([hashes[k - 1][left >= k] for k in range(_SHORTEST, _LONGEST + 1)])
            gram, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    grams = map_batches(words.select("word"), count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = grams.where(F.col("n") > max(16, letters // most_grams)).select("gram").toPandas()
    return np.sort(np.append(rows["gram"].to_numpy(np.int64).view(np.uint64), np.uint64(0)))  # one entry at least


def near_words(words: DataFrame, most_grams: int = 1 << 18) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced code point.

    ``words`` has distinct ``word`` of four code points or more. Returns ``a`` and ``b``, each pair once.

    A dictionary holds the frequent grams of 2 to 6 letters (``most_grams`` at most of each length, which
    bounds its size). Words are cut into the shortest grams that aren't frequent, and looked up by grams
    that an edit leaves alone, for each place of the edit. Grams take up a third of the shorter word at
    most, so the first or the last survives any edit.
    """
    dictionary = shared(words.sparkSession, _dictionary(words, most_grams))

    def index(batches):
        for batch in (b.slice(k, 1 << 15) for b in batches for k in range(0, b.num_rows, 1 << 15)):
            own = batch["word"].to_pylist()
            for edit in ("replacement", "insertion", "deletion"):
                size = np.array([len(w) for w in own]) - (edit == "deletion")  # that of the shorter word
                word, key = _lookups(own, np.clip(size // 3, _SHORTEST, _LONGEST), edit, dictionary.value)
                key = mix(key + np.uint64(2) * size[word].astype(np.uint64) + np.uint64(edit == "replacement"))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array([edit] * len(word)),
                                                  batch["word"].take(pa.array(word))], ["key", "edit", "word"])

    entries = materialize(map_batches(words.select("word"), index, "key long, edit string, word string"),
                          words.sparkSession, "gram-index")
    one = entries.where("edit != 'deletion'").select("key", F.col("word").alias("a"))
    other = entries.where("edit != 'insertion'").select("key", "edit", F.col("word").alias("b"))
    return (one.join(other, "key").where(((F.col("edit") == "deletion") | (F.col("a") < F.col("b")))
                                         & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct())


# ---- groups ---------------------------------------------------------------------------------------

def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The established form of each word: its commonest near word, if ``times`` as common as itself.

    ``words`` has distinct ``word`` and ``n``. Returns one row for each: ``word``, ``form`` (null if it has
    none; of equally common near words the first in code-point order), ``root`` (the last form that is
    reached from the word, itself if none), ``n``, ``n_near`` and ``form_n``. ``times`` is 2 or more.
    """
    spark = words.sparkSession
    pairs = materialize(near_words(words), spark, "near-words")
    both = (pairs.union(pairs.select("b", "a")).toDF("word", "other")
            .join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("best_n", -F.col("best.col1"))
    has_form = F.col("best_n") >= times * F.col("n")
    found = materialize(joined.select("word", F.when(has_form, F.col("best.other")).alias("form"), "n",
                                      F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                      F.when(has_form, F.col("best_n")).alias("form_n")), spark, "word-forms")
    # Each form is ``times`` as common as the word before, so 64-bit counts allow few steps; each join doubles them.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = 1
    while times ** steps < 2**63:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            spark, "word-roots")
        steps *= 2
    return (found.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def word_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the documents that look like misspelt forms of commoner words.

    About one word in 31 first loses a letter, so that there are misspellings whose origin is known.
    """
    counts = word_counts(read_table(spark, tables, "documents"), drop_one_letter)
    return spelling_variants(materialize(counts.where((F.char_length("word") >= 7) & (F.col("n") >= 2)), spark, "words"))
