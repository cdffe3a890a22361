"""Find credentials in texts, linking the parts of one that stand near each other."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.common import map_batches, slices, text_rows
from aerolith.session import materialize, read_table

#: Kinds that count by themselves, in the order in which spans with one start are listed.
STRONG = ("assign", "access", "hex")
#: Kinds that count only near a part that completes them.
WEAK = ("identifier", "endpoint", "opaque")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""(?:access_?key_?id|client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?"""
                         r"""[A-Za-z0-9+/_.@=-]{4,}""", re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"""(?:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}|(?:endpoint|host(?:name)?)["']?\x20*[:=]\x20*"""
                       r"""["']?[A-Za-z0-9_.:/-]{4,})""", re.IGNORECASE | re.ASCII)
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
_MIXED = [re.compile(p) for p in ("[0-9]", "[A-Z]", "[a-z]")]
_NAMED = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_PARTNERS = (b"keyid", b"key_id", b"clientid", b"client_id", b"accountid", b"account_id", b"username", b"user_name",
             b"login", b"://", b"endpoint", b"host")
_HEX_ONLY = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def _parts(raw: bytes) -> list[tuple[int, int, str]]:
    """Start, end and kind of every part in one text, in code points."""
    low = raw.lower()
    named = any(w in low for w in _NAMED)
    partners = any(w in low for w in _PARTNERS)
    hexes = b"x" * 24 in raw.translate(_HEX_ONLY)
    if not (named or partners or hexes or b"AKIA" in raw):
        return []
    text, found = raw.decode("utf-8", "replace"), []
    if named:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if hexes:
        found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    strong = sorted(m[:2] for m in found)
    weak = [(*m.span(), "opaque") for m in _OPAQUE.finditer(text) if all(p.search(m[0]) for p in _MIXED)]
    if partners:
        weak += [(*m.span(), "identifier") for m in _IDENTIFIER.finditer(text)]
        weak += [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
    at, reach = 0, 0
    for start, end, kind in sorted(weak):  # a weak part inside a strong one adds nothing
        while at < len(strong) and strong[at][0] < end:
            reach, at = max(reach, strong[at][1]), at + 1
        if start >= reach:
            found.append((start, end, kind))
    return sorted(found, key=lambda m: (m[0], (STRONG + WEAK).index(m[2]), m[1]))


def _scan(batches):
    for batch in slices(batches):
        rows = [[{"start": a, "end": b, "kind": k} for a, b, k in _parts(t)] for t in batch["text"].to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(rows, kind)],
                                         ["row", "doc_id", "parts"])


def find_credentials(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Find secrets, and weaker candidates that a nearby complementary part confirms.

    Assigned secrets, access keys and long hexadecimal runs always count. Identifiers (logins,
    client or key ids), endpoints (addresses, hosts) and opaque strings are weak: an identifier or
    an endpoint counts when a secret stands within ``scope`` characters, an opaque string when an
    identifier, an access key or an endpoint does. Parts that overlap don't confirm each other, so a
    web address with a long path is no finding. The interval join of the parts of one document is
    two running windows over their ends, each part against its nearest partner on either side, so
    it costs a sort and never a pair of every two parts.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``start``, ``end``
    (exclusive, in code points) and ``kind``, by start and kind. Null and empty texts have none.
    Repeated rows are each searched, an empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    scanned = materialize(map_batches(text_rows(docs), _scan, "row long, doc_id long, "
                                      "parts array<struct<start long, end long, kind string>>"), spark, "secret-parts")
    secret = F.col("kind").isin("assign", "hex", "access", "opaque")
    partner = F.col("kind").isin("access", "identifier", "endpoint")
    # Every part opens and closes; partners that closed before it opens, or open after it closes, don't overlap it.
    doc = Window.partitionBy("row")
    before = doc.orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, -1)
    after = doc.orderBy(F.desc("at"), F.desc("opens")).rowsBetween(Window.unboundedPreceding, -1)

    def near(what: Column) -> Column:
        closed, opened = F.max(F.when(what & ~F.col("opens"), F.col("at"))).over(before), F.min(F.when(what & F.col("opens"), F.col("at"))).over(after)
        return F.coalesce(F.when(F.col("opens"), F.col("at") - closed).otherwise(opened - F.col("at")) <= scope, F.lit(False))

    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(True).alias("opens")), F.struct(F.col("end").alias("at"), F.lit(False).alias("opens")))
    weak = F.exists("parts", lambda p: p["kind"].isin(*WEAK))
    linked = (scanned.where(weak).select("row", F.inline("parts")).select("*", F.inline(ends))
              .withColumns({"by_secret": near(secret), "by_partner": near(partner)})
              .groupBy("row", "start", "end", "kind").agg(F.bool_or("by_secret").alias("by_secret"), F.bool_or("by_partner").alias("by_partner"))
              .where(F.col("kind").isin(*STRONG) | F.when(F.col("kind") == "opaque", F.col("by_partner"))
                     .otherwise(F.col("by_secret")))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", _rank(F.col("kind")).alias("rank"),
                                                                       "end", "kind"))).alias("linked")))
    plain = F.transform("linked", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"),
                                                     p["kind"].alias("kind")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    return (scanned.join(linked, "row", "left")
            .select("doc_id", F.when(weak, F.coalesce(plain, none)).otherwise(F.col("parts")).alias("spans")))


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, STRONG + WEAK)), kind)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many secrets of each strong kind it holds, and where all findings lie."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda p: F.concat_ws(":", p["kind"], p["start"].cast("string"),
                                                                     p["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda p: p["kind"].isin(*STRONG))
    return find_credentials(read_table(spark, tables, "documents")).select(
        "doc_id", *map(count, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
