"""Toxicity scores by weak supervision: many voters, a label model, a linear classifier."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.common import ALPHANUMERIC, map_batches, shared, slices, text_rows, word_hashes
from aerolith.session import materialize, read_table

#: A pattern matches longer words by so many first bytes; a lexicon matches whole words.
PREFIXES = (4, 5, 6, 7, 8)
#: Each kind of entry (lexicon, and each pattern length) is dealt to so many voters.
VOTERS_PER_KIND = 2
VOTERS = VOTERS_PER_KIND * (1 + len(PREFIXES))
#: An entry needs evidence that chance would give to one in about a million words.
LEAST_EVIDENCE = 14.0


def _entry_counts(batches):
    """In how many toxic and other training texts each word and word beginning occurs."""
    for batch in slices(batches, 1 << 24):
        hashes, bounds = word_hashes(batch["text"].to_pylist(), ALPHANUMERIC, PREFIXES)
        toxic = batch["toxic"].to_pylist()
        for kind in range(hashes.shape[1]):
            own = [np.unique(hashes[a:b, kind]) for a, b in zip(bounds[:-1], bounds[1:])]
            entries, at = np.unique(np.concatenate(own), return_inverse=True)
            weights = np.repeat(np.array(toxic, np.float64), [len(o) for o in own])
            hits, every = np.bincount(at, weights, len(entries)), np.bincount(at, minlength=len(entries))
            keep = entries != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(keep.sum(), kind, np.int32)), pa.array(entries[keep].view(np.int64)),
                 pa.array(hits[keep].astype(np.int64)), pa.array((every - hits)[keep].astype(np.int64))],
                ["kind", "entry", "toxic", "other"])


class LabelModel(NamedTuple):
    """Voters form a tree: each depends on the label and on the vote of one other voter.

    ``prior`` is the toxic share, ``parent[j]`` the voter that ``j`` goes with (-1: none), and
    ``fires[y, j, v]`` the probability that ``j`` votes, given label ``y`` and its parent's vote ``v``.
    """

    prior: float
    parent: np.ndarray
    fires: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes (texts x voters, 0 or 1) are toxic."""
        beside = np.where(self.parent >= 0, votes[:, self.parent], 0)
        logs = []
        for y, share in enumerate((1 - self.prior, self.prior)):
            p = self.fires[y, np.arange(votes.shape[1]), beside]
            logs.append(np.log(share) + np.log(np.where(votes == 1, p, 1 - p)).sum(1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labelled: np.ndarray, rounds: int = 25) -> LabelModel:
    """Estimate accuracies and correlations of the voters from counted vote patterns by EM.

    ``counts`` are the texts with each pattern, ``labelled`` (2 x patterns) those known to be clean
    and toxic. Every round, the voters' correlations given the label (conditional mutual
    information) choose the tree, and weighted counts its tables. Known labels stay as they are
    and together weigh as much as all other texts, so the two classes keep their meaning.
    """
    size = votes.shape[1]
    share = labelled[1].sum() / labelled.sum()
    toxic = (labelled[1] + share) / (labelled.sum(0) + 1)
    unknown = np.maximum(counts - labelled.sum(0), 0)
    labelled = labelled * max(1.0, unknown.sum() / labelled.sum())
    for _ in range(rounds):
        joint = np.zeros((2, size, size, 2, 2))  # label, voter, other voter, their votes
        for y, share in enumerate((1 - toxic, toxic)):
            weight = (unknown * share + labelled[y])[:, None]
            for a in (0, 1):
                for b in (0, 1):
                    joint[y, :, :, a, b] = (weight * (votes == a)).T @ (votes == b)
        joint += 0.05
        single = np.stack([joint.sum(4)[:, :, 0, :]] * size, 2)
        total = joint.sum((3, 4), keepdims=True)
        shared_bits = (joint * np.log(joint * total / (single[..., None] * np.swapaxes(single, 1, 2)[..., None, :]))
                       ).sum((0, 3, 4))
        parent, inside = np.full(size, -1), [0]
        while len(inside) < size:  # the maximum spanning tree, grown from voter 0
            rest = [j for j in range(size) if j not in inside]
            best = max(((shared_bits[j, k], j, k) for j in rest for k in inside))
            parent[best[1]] = best[2]
            inside.append(best[1])
        fires = np.empty((2, size, 2))
        for j in range(size):
            table = joint[:, j, parent[j]] if parent[j] >= 0 else np.repeat(joint[:, j, j].sum(2)[..., None], 2, 2)
            fires[:, j] = table[:, 1] / table.sum(1)
        prior = float(np.clip(joint[1, 0, 0].sum() / joint[:, 0, 0].sum(), 1e-6, 1 - 1e-6))
        model = LabelModel(prior, parent, np.clip(fires, 1e-6, 1 - 1e-6))
        toxic = model.posterior(votes)
    return model


def _votes(masks: np.ndarray) -> np.ndarray:
    return (masks[:, None] >> np.arange(VOTERS)) & 1


def _fit_linear(features: list[np.ndarray], target: np.ndarray, size: int, steps: int = 400) -> np.ndarray:
    """Logistic regression on sets of features, by gradient steps scaled per weight; the last weight is the bias."""
    flat = np.concatenate(features) if features else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-8)
    for _ in range(steps):
        margin = np.bincount(row, weights[flat], len(features)) + weights[-1]
        error = 1 / (1 + np.exp(-margin)) - target
        slope = np.append(np.bincount(flat, error[row], size), error.sum()) + 1e-3 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 16_000, most_entries: int = 4096) -> DataFrame:
    """Score every text from 0 to 1; higher means likelier toxic.

    1. Words and word beginnings that mark toxic texts among the labelled ones become the entries
       of lexicons and patterns, dealt to ``VOTERS`` voters. A voter votes where an entry occurs.
    2. A generative label model learns the voters' accuracies and correlations from the vote
       patterns of all texts, which Spark counts; there are at most ``2**VOTERS`` patterns.
    3. A linear classifier over entries and votes is trained on the label model's posteriors.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) holds the rows to learn from; ``most_labels`` of them
    bound what is read for step 1 and trained on in step 3. At most ``most_entries`` entries are kept.
    Scores use the text alone. Returns ``doc_id`` and ``score`` for each input row. Null and empty
    texts get the score of a text in which no voter votes; without any toxic label all scores are 0.
    Null labels are ignored; a doc_id labelled twice counts as toxic if one of its labels says so.
    """
    spark = docs.sparkSession
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    sample = materialize(sample, spark, "toxicity-labels")
    training = materialize(text_rows(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic"),
                           spark, "toxicity-training")
    size = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    share = (size.toxic + 0.1) / (size.n + 0.2)
    toxic, other = F.col("toxic"), F.col("other")
    # How much likelier the counts are at the entry's own toxic share than at the overall one, as a logarithm.
    evidence = (toxic * F.log(F.greatest(toxic, F.lit(1)) / ((toxic + other) * share))
                + other * F.log(F.greatest(other, F.lit(1)) / ((toxic + other) * (1 - share))))
    entries = (map_batches(training, _entry_counts, "kind int, entry long, toxic long, other long")
               .groupBy("kind", "entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where((toxic >= 3 * share * (toxic + other)) & (evidence >= LEAST_EVIDENCE))
               .orderBy(evidence.desc(), "kind", "entry").limit(most_entries).collect())
    if not entries:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    kinds = []
    for kind in range(1 + len(PREFIXES)):
        own = [(np.int64(e.entry).view(np.uint64), i) for i, e in enumerate(entries) if e.kind == kind]
        own.sort()
        kinds.append((np.array([h for h, _ in own], np.uint64), np.array([i for _, i in own], np.int64)))
    voter = np.array([e.kind * VOTERS_PER_KIND + i % VOTERS_PER_KIND for i, e in enumerate(entries)])
    sent = shared(spark, (kinds, voter))

    def vote(batches):
        kinds, voter = sent.value
        marks = [np.zeros(1 << 16, bool) for _ in kinds]
        for mark, (hashes, _) in zip(marks, kinds):
            mark[hashes >> np.uint64(48)] = True
        for batch in slices(batches, 1 << 20):
            words, bounds = word_hashes(batch["text"].to_pylist(), ALPHANUMERIC, PREFIXES)
            found, owners = [], []
            for kind, (hashes, numbers) in enumerate(kinds):
                at = np.flatnonzero(marks[kind][words[:, kind] >> np.uint64(48)])
                if len(at):
                    place = np.minimum(np.searchsorted(hashes, words[at, kind]), len(hashes) - 1)
                    hit = hashes[place] == words[at, kind]
                    found.append(numbers[place[hit]])
                    owners.append(np.searchsorted(bounds, at[hit], side="right") - 1)
            rows = [[] for _ in range(batch.num_rows)]
            if found:
                for owner, entry in np.unique(np.stack((np.concatenate(owners), np.concatenate(found)), 1), axis=0).tolist():
                    rows[owner].append(entry)
            masks = [int(np.bitwise_or.reduce(1 << voter[r])) if r else 0 for r in rows]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(masks, pa.int32()),
                                              pa.array(rows, pa.list_(pa.int32()))], ["doc_id", "votes", "entries"])

    voted = materialize(map_batches(text_rows(docs), vote, "doc_id long, votes int, entries array<int>"),
                        spark, "toxicity-votes")
    patterns = voted.groupBy("votes").count().collect()
    if not patterns:
        return voted.select("doc_id", F.lit(0.0).alias("score"))
    places = {p.votes: i for i, p in enumerate(patterns)}
    votes, counts = _votes(np.array(list(places))), np.array([p["count"] for p in patterns], float)
    rows = voted.join(F.broadcast(sample), "doc_id").select("votes", "entries", "toxic").collect()
    labelled = np.zeros((2, len(patterns)))
    np.add.at(labelled, ([r.toxic for r in rows], [places[r.votes] for r in rows]), 1)
    label_model = fit_label_model(votes, counts, labelled)

    fired = _votes(np.array([r.votes for r in rows]))
    inputs = [np.concatenate((r.entries, len(entries) + np.flatnonzero(v))).astype(np.int64) for r, v in zip(rows, fired)]
    weights = _fit_linear(inputs, label_model.posterior(fired), len(entries) + VOTERS)
    linear = shared(spark, weights)

    def score(batches):
        for batch in batches:
            weights, out = linear.value, []
            fired = _votes(batch["votes"].to_numpy()) @ weights[-1 - VOTERS:-1] + weights[-1]
            for own, base in zip(batch["entries"].to_pylist(), fired):
                out.append(1 / (1 + np.exp(-np.clip(base + weights[own].sum() if own else base, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.float64())], ["doc_id", "score"])

    return voted.mapInArrow(score, "doc_id long, score double")


def held_out() -> Column:
    """A fifth of the documents is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    scored = score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
