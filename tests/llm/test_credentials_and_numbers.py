"""Linked credential parts and valid pseudonyms, on values made up for the tests."""

import random

from aerolith.llm import pseudonyms
from aerolith.llm.secrets import STRONG, _parts, find_credentials

ADDRESS = "https://example.com/News/2024/05/Some-Long-Title-Of-An-Article-About-Rivers"
OPAQUE = "Zx81Qm4Lk0Pw7Tn2Rb5Yc9Hd3Gf6Js1VaE"
DOCS = "doc_id long, text string"


def linked_pairwise(text, scope):
    """Every part against every other."""
    parts = _parts(text.encode())
    secret, partner = ("assign", "hex", "access", "opaque"), ("access", "identifier", "endpoint")

    def confirmed(part):
        wanted = partner if part[2] == "opaque" else secret
        return any(o[2] in wanted and (0 <= part[0] - o[1] <= scope or 0 <= o[0] - part[1] <= scope) for o in parts if o != part)

    return [p for p in parts if p[2] in STRONG or confirmed(p)]


def test_parts_confirm_each_other_only_side_by_side(spark):
    rng = random.Random(1)
    pieces = [ADDRESS, OPAQUE, "login: someone", "password=hunter22", "AKIA" + "Q7" * 8, "ab12" * 7, "host=db.example", "plain words " * 3, f'client_id="{OPAQUE}"']
    texts = [" ".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(120)] + [ADDRESS, "", None, f"{ADDRESS} {OPAQUE}"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_credentials(docs, scope=30).collect()}
    assert found == {i: linked_pairwise(t or "", 30) for i, t in enumerate(texts)}
    assert found[120] == [] and {k for *_, k in found[123]} == {"endpoint", "opaque"}


def test_credentials_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "token=abcdef1", "x", 5)] * 2 + [(None, "token=abcdef1", None, None)], f"{DOCS}, kind string, row int")
    assert [(r.doc_id, len(r.spans)) for r in find_credentials(docs).orderBy("doc_id").collect()] == [(None, 1), (1, 1), (1, 1)]
    assert find_credentials(docs.limit(0)).count() == 0


def test_pseudonyms_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "123-45-6789", "x", 5)] * 2 + [(None, None, None, None)], f"{DOCS}, replaced string, row int")
    found = pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_replaced) for r in found] == [(None, 0), (1, 1), (1, 1)] and found[1].text == found[2].text != "123-45-6789"
    assert pseudonyms.pseudonymise(docs.limit(0), "k").count() == 0


def test_social_numbers_stay_valid_and_apart():
    permute, rng = pseudonyms.Feistel(b"key"), random.Random(2)
    valid = {f"{rng.choice([1, 665, 667, 899, rng.randint(1, 665)]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}" for _ in range(2000)}
    new = {pseudonyms.pseudonym("social", v, permute) for v in valid}
    assert len(new) == len(valid)
    for number in new:
        area, group, serial = number.split("-")
        assert len(number) == 11 and "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    assert all(pseudonyms.pseudonym("social", v, permute) is None for v in ("000-12-3456", "666-12-3456", "900-12-3456", "123-00-3456", "123-45-0000"))
