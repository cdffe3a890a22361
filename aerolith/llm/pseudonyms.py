"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
import secrets
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerolith.llm.common import map_batches, slices, text_rows
from aerolith.session import read_table

_DAYS = (dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal())
_KINDS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}(?P<a>[-/.])[0-9]{2}(?P=a)[0-9]{2}|[0-9]{2}(?P<b>[-/.])[0-9]{2}(?P=b)[0-9]{4})"
            r"(?![0-9]|[./-][0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
}
_FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _KINDS.items()), re.ASCII)
_ALONE = {kind: re.compile(pattern, re.ASCII) for kind, pattern in _KINDS.items()}
#: Random keys by application id, for those that set none.
_DRAWN_KEYS: dict[str, str] = {}
#: Leading digits and lengths that card issuers use.
_ISSUED = re.compile(r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[1-5]|2[2-7])[0-9]{14}|220[0-9]{13,16}|3[47][0-9]{13}"
                     r"|3(?:0[0-5]|[689][0-9])[0-9]{11,16}|35[0-9]{14,17}|(?:5[06-8]|6[0-9])[0-9]{11,17}|8[12][0-9]{14,17}")


class Feistel:
    """A keyed permutation of the numbers below ``size``, by Feistel rounds and cycle walking."""

    def __init__(self, key: bytes, rounds: int = 8):
        self.key, self.rounds = key, rounds

    def __call__(self, value: int, size: int, tweak: str) -> int:
        if size < 2:
            return value
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:  # the walk stays on the value's cycle, so it comes back below size
            left, right = value >> half, value & mask
            for k in range(self.rounds):
                digest = hmac.digest(self.key, f"{tweak}:{size}:{k}:{right}".encode(), "sha256")
                left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
            value = left << half | right
            if value < size:
                return value


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _iban_rest(country: str, check: str, body: str) -> int:
    return int("".join(str(int(c, 36)) for c in body + country + check)) % 97


def _refill(shape: str, values: str, kinds: str) -> str:
    """``shape`` with its characters of ``kinds`` replaced by ``values`` in order."""
    rest = iter(values)
    return "".join(next(rest) if c in kinds else c for c in shape)


def _by_class(text: str, permute: Feistel, tweak: str) -> str:
    """Permute the digits, small and capital letters of ``text`` among themselves, each class as one number."""
    for letters in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        own = [letters.index(c) for c in text if c in letters]
        value = 0
        for digit in own:
            value = value * len(letters) + digit
        value, out = permute(value, len(letters) ** len(own), f"{tweak}:{letters[0]}"), []
        for _ in own:
            value, digit = divmod(value, len(letters))
            out.append(letters[digit])
        text = _refill(text, "".join(reversed(out)), letters)
    return text


def _social(found: str, permute: Feistel) -> str | None:
    """Another valid social security number: areas 001 to 899 but for 666, groups from 01, serials from 0001."""
    area, group, serial = map(int, found.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(place, 898 * 99 * 9999, "social"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def pseudonym(kind: str, found: str, permute: Feistel) -> str | None:
    """The pseudonym of a valid value, valid itself and of the same format; None if it isn't valid."""
    digits = "".join(c for c in found if c in string.digits)
    if kind == "email":
        name, _, domain = found.partition("@")
        return f"{_by_class(name, permute, kind)}@{domain}"
    if kind == "iban":
        country, check, body = found[:2], found[2:4], found[4:].replace(" ", "")
        if _iban_rest(country, check, body) != 1:
            return None
        body = _by_class(body, permute, kind + country)
        check = f"{98 - _iban_rest(country, '00', body):02d}"
        return country + check + _refill(found[4:], body, string.digits + string.ascii_uppercase)
    if kind == "address":
        octets = [int(x) for x in found.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(octets, "big"), 1 << 32, kind).to_bytes(4, "big")))
    if kind == "date":
        parts = re.split("[-/.]", found)
        first_year = len(parts[0]) == 4
        for order in ((0, 1, 2),) if first_year else ((2, 1, 0), (2, 0, 1)):
            try:
                day = dt.date(*(int(parts[i]) for i in order)).toordinal()
            except ValueError:
                continue
            if _DAYS[0] <= day < _DAYS[1]:
                new = dt.date.fromordinal(_DAYS[0] + permute(day - _DAYS[0], _DAYS[1] - _DAYS[0], kind))
                values = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")))
                return _refill(found, "".join(values[i] for i in range(3)), string.digits)
        return None
    if kind == "card":
        if _luhn(digits[:-1]) != int(digits[-1]):
            return None
        body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), kind):0{len(digits) - 1}d}"
        return _refill(found, body + str(_luhn(body)), string.digits)
    if kind == "social":
        return _social(found, permute)
    if kind == "phone" and not 7 <= len(digits) <= 15:
        return None
    kept = len(re.match(r"\+[0-9]{1,3}(?=[\x20.(-])|", found)[0].lstrip("+")) if kind == "phone" else 0
    rest = digits[kept:]
    return _refill(found, digits[:kept] + f"{permute(int(rest), 10 ** len(rest), kind):0{len(rest)}d}", string.digits)


def _readings(text: str, start: int, inside: bool) -> Iterator[tuple[str, int]]:
    """Each kind and end that a value beginning at ``start`` may have, longer ones of a kind first.

    Cards and IBANs may have taken in a neighbouring number or word, so they are also tried up to
    each separator. One card number in ten is valid by chance; so a part of a longer run of digits
    (``inside``: the run began before ``start``) also needs an issuer's leading digits and length.
    """
    for kind, pattern in _ALONE.items():
        match = pattern.match(text, start)
        if not match:
            continue
        ends = [match.end()]
        if kind in ("card", "iban"):
            ends += [e for e in range(match.end() - 1, start, -1) if text[e] in " -" and pattern.fullmatch(text, start, e)]
        for end in ends:
            part = inside or end < match.end() or "-" in (text[start - 1:start], text[end:end + 1])
            if kind != "card" or not part or _ISSUED.fullmatch(re.sub("[ -]", "", text[start:end])):
                yield kind, end


def personal_values(text: str, new: Callable[[str, str], str | None]) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and replacement of each value for which ``new(kind, value)`` isn't None, in order."""
    at = tried = 0
    while match := _FOUND.search(text, at):
        start = match.start()
        for kind, end in _readings(text, start, start < tried):
            value = new(kind, text[start:end])
            if value is not None:
                yield kind, start, end, value
                at = end
                break
        else:
            at = start + 1
        tried = max(tried, match.end())


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values by pseudonyms; equal values get equal pseudonyms in all documents.

    Found are e-mail names, IBANs, card numbers, social security and phone numbers, dates (1900 to
    2099) and IPv4 addresses. What has check digits or a calendar is validated first; if that fails,
    its shorter parts and the other kinds are tried, and look-alikes valid in no way stay. A Feistel
    network keyed with ``key`` permutes each kind within its format: separators, lengths, country
    codes and mail domains stay, check digits are made anew, dates stay dates. Whoever holds the key
    can invert it. Rows are independent, so there is no shuffle.

    Returns one row per input row: ``doc_id``, ``text``, ``n_replaced``, ``replaced`` (array of
    ``kind``, and ``start`` and ``end`` in the original text, in code points). Null texts become
    empty ones, repeated rows stay repeated, an empty table gives an empty result, and other columns are ignored.
    """
    def run(batches):
        permute, known = Feistel(hashlib.sha256(key.encode()).digest()), {}

        def new(kind: str, value: str) -> str | None:
            if (kind, value) not in known:
                known[kind, value] = pseudonym(kind, value, permute)
            return known[kind, value]

        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            texts, replaced = [], []
            if len(known) >= 100_000:
                known.clear()
            for raw in batch["text"].to_pylist():
                text, own = raw.decode("utf-8", "replace"), []

                parts, done = [], 0
                for kind, start, end, value in personal_values(text, new) if re.search("[0-9@]", text) else ():
                    own.append({"kind": kind, "start": start, "end": end})
                    parts += text[done:start], value
                    done = end
                texts.append("".join(parts) + text[done:])
                replaced.append(own)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()),
                                              pa.array([len(r) for r in replaced], pa.int32()), pa.array(replaced, spans)],
                                             ["doc_id", "text", "n_replaced", "replaced"])

    return map_batches(text_rows(docs), run, "doc_id long, text string, n_replaced int, "
                       "replaced array<struct<kind string, start int, end int>>")


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents with pseudonyms, under the key in ``spark.aerolith.pseudonym.key``.

    Without that setting a random key is drawn for the application: equal values stay linked in all its
    results, and nobody can invert them, but another application gives other pseudonyms.
    """
    drawn = _DRAWN_KEYS.setdefault(spark.sparkContext.applicationId, secrets.token_hex(32))
    return pseudonymise(read_table(spark, tables, "documents"), spark.conf.get("spark.aerolith.pseudonym.key", drawn))
