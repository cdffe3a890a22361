"""Shared lines, spelling variants and hard negatives against brute-force versions, on small made-up tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm.hard_negatives import hard_negatives, whole_vectors
from aerolith.llm.line_bitmaps import SHARED_LINES_SQL, apply_bitmaps, documents_without_shared_lines, line_keep_bitmaps
from aerolith.llm.spelling_variants import drop_one_letter, near_words, spelling_variants, word_counts
from tests.oracle import assert_same

RANDOM = np.random.default_rng(5)
COMMON = "  This line stands in many documents.\t"
#: Made-up texts: shared lines in other cases and places, short lines, no text, and one of many lines.
TEXTS = [f"{COMMON}\nown first line of this text\n{COMMON.upper()}", f"short\n{COMMON.strip()}\nshort", COMMON + "\n", "short\nshort", "short",
         "", None, "\n", "Ünicode line that three texts have\nx", "ünicode line that three texts have\ny", "Ünicode line that three texts have",
         "Ünicode line that three texts have", "\n".join([COMMON, "x"] * 200), "twice in one text only, so it stays\n" * 3]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shared_lines(spark):
    documents, lines = defaultdict(set), [(t or "").split("\n") for t in TEXTS]
    for i, own in enumerate(lines):
        for line in own:
            documents[low(line.strip(" \t\n\v\f\r"))].add(i)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pos int, keep string")
    found = {r.doc_id: r for r in apply_bitmaps(docs.repartition(3), line_keep_bitmaps(docs)).collect()}
    for i, own in enumerate(lines):
        kept = [x for x in own if len(key := low(x.strip(" \t\n\v\f\r"))) < 20 or len(documents[key]) < 3 or max(documents[key]) == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].text) == (len(own), len(own) - len(kept), "\n".join(kept))


def test_shared_lines_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert line_keep_bitmaps(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, COMMON), (1, COMMON), (1, COMMON), (1, COMMON + "\nmore"), (2, COMMON)], schema)
    found = sorted(((r.doc_id or 0, r.text) for r in apply_bitmaps(docs, line_keep_bitmaps(docs)).collect()))
    assert found == [(0, ""), (1, ""), (1, ""), (1, "more"), (2, COMMON)]


def test_shared_lines_match_reference_sql(spark, odd, sf001):
    for tables in (odd, sf001):
        assert_same(documents_without_shared_lines(spark, tables), tables, SHARED_LINES_SQL)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcdefgé"])
def test_near_words(spark, letters):
    """Few letters make nearly every gram frequent, many make most of them rare."""
    words = {"".join(RANDOM.choice(list(letters), RANDOM.integers(4, 15))) for _ in range(500)} | {"a" * 40, "a" * 41, "b" + "a" * 40}
    for w in sorted(words)[::3]:
        i = RANDOM.integers(0, len(w) + 1)
        words |= {x for x in (w[:i] + "b" + w[i:], w[:i] + w[i + 1:], w[:i] + "a" + w[i + 1:]) if len(x) >= 4}
    found = [tuple(sorted((r.a, r.b))) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    ordered = sorted(words)
    assert len(set(found)) == len(found)
    assert set(found) == {(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:] if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def test_forms_and_roots(spark):
    rows = [("mountain", 1000), ("montain", 50), ("montaim", 5), ("fountain", 1000), ("lonesome", 7), ("bountain", 100)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {"mountain": (None, "mountain", 1000, 3, None), "montain": ("mountain", "mountain", 50, 2, 1000),
                     "montaim": ("montain", "mountain", 5, 1, 50), "fountain": (None, "fountain", 1000, 2, None),
                     "lonesome": (None, "lonesome", 7, 0, None), "bountain": ("fountain", "fountain", 100, 2, 1000)}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    texts = ["One one ÉTÉ été x2y", None, "", "word " * 50_000, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected, damaged = Counter(), Counter()
    for i, t in enumerate(texts):
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            expected[low(w)] += 1
            damaged[drop_one_letter(i, low(w))] += 1
    assert {r.word: r.n for r in word_counts(docs).collect()} == expected
    assert {r.word: r.n for r in word_counts(docs, drop_one_letter).collect()} == damaged


@pytest.mark.parametrize("block_rows, anchor_rows", [(16_384, 4_096), (90, 7)])
def test_hard_negatives(spark, block_rows, anchor_rows):
    centres = RANDOM.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + RANDOM.normal(size=20) * 0.7).tolist(), int(i % 3)) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 3) for i in range(9)]  # ties
    rows += [(500, None, 1), (501, [1.0], None), (502, [None, 1.0], 1), (503, [math.nan], 1), (504, [math.inf], 1), (505, [], 1), (506, [3.0] * 33, 2),
             (None, [1.0], 1), (0, rows[0][1], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, limits int").repartition(3)
    own = {r[0]: (r[2], np.pad(np.floor(256 * np.array(r[1])), (0, 33 - len(r[1]))).astype(int)) for r in rows[:409] + [rows[414], rows[415]]}
    expected = set()
    for a in range(0, 400, 10):
        score = {i: int(v @ own[a][1]) for i, (_, v) in own.items()}
        order = sorted(own, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and own[i][0] == own[a][0]][:5]:
            fit = [i for i in order if own[i][0] != own[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            expected |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit)}
    vectors = whole_vectors(table)
    found = hard_negatives(vectors, vectors.where("vec_id % 10 = 0 AND vec_id < 400"), block_rows=block_rows, anchor_rows=anchor_rows)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_line_digest_is_that_of_the_remaining_bytes(spark, tmp_path):
    spark.createDataFrame([(1, "é\n" + COMMON)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = documents_without_shared_lines(spark, str(tmp_path)).first()
    assert row.kept_sha256 == hashlib.sha256(("é\n" + COMMON).encode()).hexdigest()
