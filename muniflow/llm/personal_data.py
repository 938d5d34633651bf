"""Finds personal data: patterns propose spans, check digits confirm them, words nearby raise or lower their score.

Mail and network addresses, card numbers and international phone numbers are
reported wherever pattern and check agree.  Account numbers, national phone numbers
and secrets look more like other text; they are reported once their score reaches a
threshold, which most of them only do beside a fitting word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import keyed, public_id, read

NEAR = 40
THRESHOLD = 0.6
BASE = ("email", "ip", "card", "phone")
SPAN = "struct<kind: string, start: int, end: int, score: double>"

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of the others (ISO/IEC 7812)."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _account_number(text: str) -> int:
    """How much of ``text``, up to its end or a space, has the check digits of ISO 7064 as IBAN uses them."""
    end = len(text)
    while end >= 15:
        plain = text[:end].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", 0, end)
    return 0


def _is_address(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in text.split(".")]
    return all(len(p) < 4 and int(p) < 256 for p in parts)


def _is_card(text: str) -> bool:
    return 14 <= len(text) - text.count(" ") - text.count("-") <= 19 and passes_luhn(_digits(text))


def _with_digits(least: int, most: int) -> Callable[[str], bool]:
    return lambda text: least <= len(_digits(text)) <= most


class Kind(NamedTuple):
    """A pattern, its check, the score of a confirmed span, and words that speak for or against it.

    ``confirms`` is true for a right match; a number is the length of the part that is right.
    """

    name: str
    pattern: re.Pattern[str]
    confirms: Callable[[str], int]
    score: float
    words_for: re.Pattern[str]
    words_against: re.Pattern[str]


def _words(*words: str) -> re.Pattern[str]:
    return re.compile(r"(?<!\w)(?:" + "|".join(words) + ")", re.IGNORECASE)


# A lookbehind keeps a search from starting again inside a run that already failed.
KINDS = (
    Kind("ip", re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_address,
         0.6, _words("ip", "host", "server", "address", "adresse"), _words("version", "release", "v")),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card,
         0.7, _words("card", "visa", "credit", "karte", "carte", "tarjeta"), _words("order", "isbn", "article", "artikel")),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _with_digits(10, 15),
         0.7, _words("tel", "phone", "call", "fax", "mobil"), _words("score", "utc", "gmt")),
    Kind("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), _account_number,
         0.8, _words("iban", "account", "konto", "compte", "cuenta"), _words("example", "beispiel")),
    Kind("national phone", re.compile(r"(?<![\w+.,/-])0[1-9][0-9]*[ ()/-]{1,2}[0-9][ 0-9-]*[0-9](?![\w,])"), _with_digits(7, 12),
         0.4, _words("tel", "phone", "call", "fax", "mobil"), _words("order", "version")),
    Kind("secret", re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"), lambda s: len(set(s)) > 8,
         0.3, _words("token", "secret", "password", "passwort", "api.?key", "credential"), _words("sha", "md5", "commit", "checksum", "digest")),
)


_ORDER = {name: i for i, name in enumerate(["email", *(kind.name for kind in KINDS)])}


def _mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, looked up from their @, so that long runs of letters cost no more than others."""
    end = 0
    for found in _AT_DOMAIN.finditer(text):
        at = found.start()
        before = text[max(end, text.rfind("@", end, at) + 1):at]
        start = at - len(before) + len(before.rstrip(_LOCAL_PART))
        if start < at:
            end = found.end()
            yield start, end


def _confirmed(text: str, kind: Kind) -> Iterator[tuple[str, int, int, float]]:
    for match in kind.pattern.finditer(text):
        if length := kind.confirms(match.group()):
            start, end = match.span() if length is True else (match.start(), match.start() + length)
            near = text[max(start - NEAR, 0):start] + "\n" + text[end:end + NEAR]
            yield kind.name, start, end, round(
                kind.score + 0.3 * bool(kind.words_for.search(near)) - 0.3 * bool(kind.words_against.search(near)), 2)


def find_spans(text: str, threshold: float = THRESHOLD) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of the personal data in ``text``, by start and then kind.

    Positions count characters, ``end`` is the first one after the span.  The kinds
    in ``BASE`` are kept whatever their score; others need ``threshold`` and a place
    where none of the former stands.
    """
    found = [("email", start, end, 1.0) for start, end in _mail_addresses(text)]
    for kind in KINDS[:3]:
        found += _confirmed(text, kind)
    others = [span for kind in KINDS[3:] for span in _confirmed(text, kind) if span[3] >= threshold]
    if others:
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end, _ in found:
            taken[start:end] = True
        found += [span for span in others if not taken[span[1]:span[2]].any()]
    return sorted(found, key=lambda span: (span[1], _ORDER[span[0]]))


def personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, spans`` per row of ``docs``; ``spans`` holds what :func:`find_spans` returns.

    Null and empty texts have no spans; repeated rows get one row each.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"_id": rows["_id"], "spans": [
                [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t, threshold)] for t in rows["_text"]]})

    return keyed(docs).select("_id", "_text").mapInPandas(find, f"_id long, spans array<{SPAN}>").select(public_id(), "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts, a digest of the base kinds, and all spans."""
    found = personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
