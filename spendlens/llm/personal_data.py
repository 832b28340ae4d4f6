"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust a score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import joined, text_slices
from spendlens.llm.tables import read_table

# The part of an address from its @ on; the name before it is read backwards, which keeps long runs of letters cheap.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

KINDS = ("email", "ip", "card", "phone", "iban")
NEARBY = 40  # characters on either side
# Words that make a kind likelier, and words that speak for another meaning of the number.
HINTS = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|server|host|address", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
}
DOUBTS = re.compile(r"version|isbn|serial|order|invoice|example", re.I)
# Scores of a span without context; a passed checksum weighs most.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
HINT, DOUBT = 0.1, -0.3

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
SPANS_SQL = "array<struct<kind:string,start:int,end:int,score:double>>"


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    doubled = [int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * x - 9 * (x > 4) for x in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check digits of international bank accounts, letters read as 10 to 35."""
    plain = account.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in NAME:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (match.span() for match in pattern.finditer(text) if valid(match[0]))


def _digits(text: str) -> str:
    return "".join(x for x in text if x in "0123456789")


def _byte_parts(text: str) -> bool:
    parts = [x.lstrip("0") for x in text.split(".")]
    return all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)


FINDERS = {
    "email": _emails,
    "ip": _matches(ADDRESS, _byte_parts),
    "card": _matches(CARD, lambda x: 16 <= len(_digits(x)) <= 19 and passes_luhn(_digits(x))),
    "phone": _matches(PHONE, lambda x: 8 <= len(_digits(x)) <= 15),
    "iban": _matches(ACCOUNT, passes_mod_97),
}


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` in the order of KINDS, then of the text."""
    found = []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            around = text[max(0, start - NEARBY) : start] + "\n" + text[end : end + NEARBY]
            score = SCORES[kind] + HINT * bool(HINTS[kind].search(around)) + DOUBT * bool(DOUBTS.search(around))
            found.append((kind, start, end, round(score, 2)))
    return found


def _find(texts: pa.Array) -> pa.Array:
    names = [field.name for field in SPANS.value_type]
    parts = []
    for part in text_slices(texts):
        found = [[dict(zip(names, span, strict=True)) for span in personal_spans(text or "")] for text in part.to_pylist()]
        parts.append(pa.array(found, SPANS))
    return joined(parts, SPANS)


def with_personal_data(documents: DataFrame, column: str = "personal") -> DataFrame:
    """The documents with an array ``column`` of spans of e-mail and IP addresses, cards, phone numbers and bank accounts.

    Bounds count characters, the end exclusive. Within a kind, spans are the
    leftmost ones that do not overlap; spans of different kinds may. A span
    that fails its check is left out. The score, 0 to 1, is higher if a word
    nearby names the kind and lower if one suggests another meaning. Null texts
    have no spans.
    """
    return documents.withColumn(column, F.arrow_udf(_find, SPANS_SQL)("text"))


def _of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind and the places.

    ``base_sha256`` is the hash of the places of the first four kinds,
    ``spans`` lists those and the bank accounts.
    """
    found = with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal")
    counts = [F.size(_of_kinds(spans, (kind,))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = _of_kinds(spans, KINDS[:4])
    return found.select("doc_id", *counts[:4], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"), counts[4])
