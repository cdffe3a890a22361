"""The corpus operators against brute-force versions, on small tables that the tests make up."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm import language_model, pseudonyms
from aerolith.llm.decontamination import find_benchmark_words
from aerolith.llm.exact_dedup import exact_dedup
from aerolith.llm.line_dedup import remove_repeated_units
from aerolith.llm.packing import default_tokenizer, in_batches, pack_documents, write_batches
from aerolith.llm.secrets import find_credentials
from aerolith.llm.substring_dedup import remove_repeated_strings
from aerolith.llm.toxicity import score_toxicity

RANDOM = np.random.default_rng(11)
VOCABULARY = ["".join(RANDOM.choice(list("abcdeäé"), 5)) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, words))


BASE, PASSAGE = prose(200), prose(90)
#: Made-up texts: copies, near copies, a passage in two texts, a periodic text, empty, null and tiny ones.
TEXTS = [BASE, BASE.replace("a", "A"), BASE, BASE.replace(" ", "  ", 1), BASE + " tail of it", prose(60) + " " + PASSAGE + " " + prose(50),
         PASSAGE + " " + prose(20), "abc " * 700, "", None, "one", "ONE", " \t\n", prose(3000), *(prose(80) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n long").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, empty, spark):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[low(t)].append(i)
    for r in exact_dedup(docs).collect():
        own = groups[low(TEXTS[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    assert exact_dedup(empty).count() == 0
    again = exact_dedup(spark.createDataFrame([(1, "a"), (1, "a"), (None, "A")], "doc_id long, text string")).collect()
    assert sorted(r.kept for r in again) == [False, False, True]


def test_remaining_text_is_returned_for_every_document(docs):
    rows = remove_repeated_strings(docs).collect()
    assert len(rows) == len(TEXTS) and any(r.removed for r in rows) and not all(r.removed for r in rows)
    for r in rows:
        kept, at = b"", 0
        whole = (TEXTS[r.doc_id] or "").encode()
        for s in r.removed:
            kept, at = kept + whole[at:s.start], s.end
        assert bytes(r.text) == kept + whole[at:] and r.n_bytes == len(whole)
        assert r.text_sha256 == hashlib.sha256(r.text).hexdigest()


def test_repeated_strings_meet_their_texts_by_shuffling(docs):
    """Spans grow with the texts, so they are never gathered on the driver."""
    plan = remove_repeated_strings(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("part_rows", [20_000, 2])
def test_long_strings(docs, empty, part_rows):
    raw, seen = [(t or "").encode() for t in TEXTS], Counter()
    for t in raw:
        seen.update(t[p:p + 400] for p in range(len(t) - 399))
    for r in remove_repeated_strings(docs, part_rows=part_rows).collect():
        text, cut = raw[r.doc_id], np.zeros(len(raw[r.doc_id]), bool)
        for p in range(len(text) - 399):
            if seen[text[p:p + 400]] > 1:
                cut[p:p + 400] = True
        gone = np.zeros(len(text), bool)
        for s in r.removed:
            gone[s.start:s.end] = True
        assert (gone == cut).all(), r.doc_id
    assert remove_repeated_strings(empty).count() == 0


def test_benchmark_passages(docs, empty, spark):
    words = PASSAGE.split()
    items = spark.createDataFrame([(1, " ".join(words[5:30])), (2, words[40] + ", " + words[41]), (3, None), (4, "")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_words(docs, items).collect()}
    for i in (5, 6):
        assert found[i].n_hit >= 27 and found[i].item_ids == ["1", "2"]
    assert found[9].n_words == 0 and found[7].n_hit == 0
    assert find_benchmark_words(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_words(empty, items).count() == 0


def test_packing_loses_no_token(docs, empty):
    from tokenizers import Tokenizer
    tokenizer, pieces = Tokenizer.from_file(default_tokenizer()), defaultdict(list)
    for r in pack_documents(docs, default_tokenizer()).collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 4096
        pieces[r.doc_id].append((r.start, bytes(r.tokens)))
    for i, t in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(own for _, own in sorted(pieces[i])), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    assert pack_documents(empty, default_tokenizer()).count() == 0


def test_batches_hold_pieces_of_one_length(spark, tmp_path):
    """Every batch but the last of a task's bucket is full; long pieces stand alone; nothing is lost."""
    packed = [(i, 1 << i % 5, (task << 33) + i, b"x") for task in (0, 3) for i in range(200)]  # 40 pieces a length and task
    pieces = spark.createDataFrame(packed, "doc_id long, length long, sequence_id long, tokens binary")
    write_batches(pieces.repartition(4), str(tmp_path / "batches"), batch_tokens=12)
    rows = spark.read.parquet(str(tmp_path / "batches")).collect()
    assert sorted((r.doc_id, r.length, r.sequence_id, bytes(r.tokens)) for r in rows) == sorted(packed)
    for length in (1, 2, 4, 8, 16):
        size, found = max(1, 12 // length), Counter(r.batch for r in rows if r.length == length)
        expected = [min(size, 40 - at) for at in range(0, 40, size)] * 2
        assert sorted(found.values()) == sorted(expected)
    assert in_batches(pieces.where("false")).count() == 0


def test_likelihood_is_exact():
    import pyarrow as pa
    states, symbols = 3, 5
    model = language_model.Model(*(x / x.sum(-1, keepdims=True) for x in (RANDOM.random(states), RANDOM.random((states, states)))),
                                 (lambda e: e / e.sum(0))(RANDOM.random((symbols, states))))
    texts = [RANDOM.integers(0, symbols, n).astype(np.uint16) for n in (1, 7, 300, 128, 5)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array([t.tobytes() for t in texts], pa.binary())], ["row", "symbols"])
    got = next(language_model._log_likelihoods([batch], model, piece=64))["model_score"].to_pylist()
    for text, score in zip(texts, got):
        ahead, total = model.start * model.emit[text[0]], 0.0
        for s in text[1:]:
            total, ahead = total + math.log10(ahead.sum()), (ahead / ahead.sum() @ model.move) * model.emit[s]
        assert math.isclose(score, total + math.log10(ahead.sum()), rel_tol=1e-9)


def test_language_model_on_odd_rows(docs, empty):
    rows = language_model.language_model_scores(docs, "doc_id % 4 = 0", rounds=2).collect()
    assert len(rows) == len(TEXTS) and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert language_model.language_model_scores(empty, "false").count() == 0


def test_rare_words_have_their_own_emissions(spark):
    """Two made-up languages of 40,000 words each, every word seen twice: only rare words tell them apart."""
    words = np.array([f"{'xy'[k % 2]}{k}" for k in range(80_000)])
    order = [RANDOM.permutation(40_000).reshape(-1, 200) * 2 + language for language in (0, 1) for _ in range(2)]
    rows = [(i, " ".join(words[w])) for i, w in enumerate(np.concatenate(order))]
    mixed = np.stack((order[0][:20, :100], order[2][:20, :100]), axis=2).reshape(20, 200)
    pure = np.concatenate((order[0][:10], order[2][:10]))
    rows += [(-1 - i, " ".join(words[w])) for i, w in enumerate(np.concatenate((pure, mixed)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in language_model.language_model_scores(docs, "doc_id < 0", states=2, rounds=12).collect()}
    assert found[-1].train_tokens == 160_000 + 800 and found[-1].n_known == 201
    gain = [found[-1 - i].score - found[-1 - i].base_score for i in range(40)]
    assert min(gain[:20]) > max(gain[20:]) + 10


def test_repeated_lines(spark, empty):
    line = "A line of words that is repeated."
    rows = [(2, f"{line}\nFirst own line of the second text."), (1, f"Own words come before it here. {line} End."), (3, None)]
    found = {r.doc_id: r for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[1][1] and found[3].text == ""
    assert line not in found[2].text and found[2].removed[0].first_doc_id == 1
    assert remove_repeated_units(empty).count() == 0


def test_credentials_link_only_nearby_parts(spark):
    # Invented values in the shape of credentials.
    opaque = "Zx9" + "kQ7mP2vT" * 5
    rows = [(1, f'password = "hunter22" at https://db.example.com, {opaque}'), (2, f"see https://example.com {'x ' * 600}{opaque}"),
            (3, "login: someone"), (4, None)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in
             find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["assign", "endpoint", "opaque"], 2: [], 3: [], 4: []}


def test_pseudonyms_keep_format_and_validity(spark):
    permute = pseudonyms.Feistel(b"key")
    assert sorted(permute(x, 1000, "t") for x in range(1000)) == list(range(1000))
    # Invented personal data.
    text = "Card 4111 1111 1111 1111, born 1984-02-29, jo.doe7@mail.example.com, 10.0.0.7, 4111 1111 1111 1112"
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(1, text), (2, text + "!"), (3, None)], "doc_id long, text string"),
                                   "key").collect()
    new = rows[0].text
    assert rows[1].text == new + "!" and rows[2].text == "" and rows[0].n_replaced == 4
    card = re.search(r"Card ((?:\d{4} ){3}\d{4})", new)[1].replace(" ", "")
    assert pseudonyms._luhn(card[:-1]) == int(card[-1]) and card != "4111111111111111"
    assert new.endswith("4111 1111 1111 1112") and re.search(r"\d{4}-\d{2}-\d{2}", new) and "@mail.example.com" in new


@pytest.mark.parametrize("text, values", [  # Invented personal data.
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
    ("no. 12 4111-1111-1111-1111-123", ["4111-1111-1111-1111"]),
    ("12-4111 1111 1111 1111", ["4111 1111 1111 1111"]),
    ("BE68 5390 0754 7034 EUR", ["BE68 5390 0754 7034"]),
    ("REF1 BE68 5390 0754 7034 EUR 10", ["BE68 5390 0754 7034"]),
    ("555 123 4567 12 34 5", ["555 123 4567"]),
    ("4111 1111 1111 1112 12", []),
    ("11 12 13 14 15 16 17 18 19 20 21 22 23 24 25 26", []),
])
def test_personal_values_beside_other_numbers(text, values):
    permute = pseudonyms.Feistel(b"key")
    found = list(pseudonyms.personal_values(text, lambda kind, value: pseudonyms.pseudonym(kind, value, permute)))
    assert [text[start:end] for _, start, end, _ in found] == values


def test_toxicity_finds_held_out_texts(spark, docs, empty):
    # "grumbolt" and "vexnar..." are invented insults.
    rows = [(i, prose(40) + (" grumbolt vexnar" + VOCABULARY[i % 400] if i % 5 == 0 else "") + " " + prose(9), int(i % 5 == 0))
            for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), table.where("doc_id < 400")).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[400:])
    assert {r.score for r in score_toxicity(docs, table.limit(0)).collect()} == {0.0}
    assert score_toxicity(empty, table).count() == 0


def test_pipeline_stages_keep_columns_and_clean_texts(spark, docs, tmp_path):
    import corpus_pipeline
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / str(k)))
        kept = spark.read.parquet(str(tmp_path / str(k)))
        assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert {13, *range(14, 34)} <= left and not {5, 6} & left and len({0, 1, 2, 3, 4} & left) == 1
    assert corpus_pipeline.run(spark, str(tmp_path)).agg({"doc_tokens": "max"}).first()[0] > 3000
