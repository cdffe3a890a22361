"""Line dedup and the language model's base scores against brute-force versions, on small made-up tables."""

import math
import re
import time
from collections import Counter

import numpy as np

from aerolith.llm.language_model import Totals, _packed, _unpacked, language_model_scores
from aerolith.llm.line_dedup import _units, remove_repeated_units

RANDOM = np.random.default_rng(8)


def test_units_of_random_text():
    for _ in range(300):
        raw = "".join(RANDOM.choice(list("ab.!? \n"), RANDOM.integers(0, 40))).encode()
        ends = [i + 1 for i in range(len(raw)) if raw[i:i + 1] == b"\n" or raw[i:i + 1] in (b".", b"!", b"?") and raw[i + 1:i + 2].isspace()]
        bounds = [0, *ends, len(raw)]
        expected = [(a, b) for a, b in zip(bounds, bounds[1:]) if re.search(rb"[a-z0-9]", raw[a:b])]
        assert [(u["start"], u["end"]) for u in _units(raw, 1)] == expected


def test_long_runs_of_punctuation_take_linear_time():
    begin = time.monotonic()
    assert _units(b"." * 2_000_000 + b"x", 1) == _units(b"." * 2_000_000 + b"x", 1)
    assert time.monotonic() - begin < 5


def test_repeated_units_of_many_texts(spark):
    sentences = [" ".join(f"w{RANDOM.integers(0, 99)}" for _ in range(RANDOM.integers(3, 8))) + "." for _ in range(40)]
    texts = {i: " ".join(RANDOM.choice(sentences, 6)) for i in range(60)}
    seen, expected = set(), {}
    for i, text in texts.items():
        left = ""
        for unit in re.findall(r"[^.]*\.", text):
            words = tuple(unit.strip(" .").split())
            if len(words) < 5 or words not in seen:
                left += unit
            if len(words) >= 5:
                seen.add(words)
        expected[i] = left
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, row int, units string").repartition(4)
    assert {r.doc_id: r.text for r in remove_repeated_units(docs).collect()} == expected


def test_base_scores_and_whole_counts(spark):
    texts = [" ".join(RANDOM.choice([f"W{k}" for k in range(60)], RANDOM.integers(0, 90)) ) for _ in range(80)] + ["", None, "new words here", "\tw1\n"]
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split() + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    size, kinds = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([*enumerate(texts), (5, "w1 w2")], "doc_id long, text string").repartition(3)
    counts.update(["w1", "w2", None])
    size += 3
    found = language_model_scores(docs, "doc_id % 4 = 0", rounds=2).where("doc_id != 5").collect()
    assert {r.train_tokens for r in found} == {size}
    for r in found:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own)) and math.isclose(r.base_score, base, rel_tol=1e-9)


def test_very_large_counts_are_kept():
    n = np.array([5_000_000_001, 1, 0])
    counts = np.array([[0.25, 0.75], [1.0, 0.0], [0.0, 0.0]]) * n[:, None]
    assert np.rint(_unpacked(_packed(counts, n), 2).sum(1)).tolist() == n.tolist()
    assert Totals(None, None, None, 10**12, 3).unigram(n)[0] > 0.004
