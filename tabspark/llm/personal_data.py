"""Personal data in texts: an automaton finds anchors, small parsers expand and validate them.

Anchors are at-signs, plus signs, digits, and cues such as ``://`` and ``IBAN``.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import read_table

KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[A-Za-z0-9._%+-]+:[^\s/@:]+(?=@)")
IBAN = re.compile(r"[\x20:]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", "IBAN", *"0123456789"):
        automaton.add_word(cue, "digit" if cue.isdigit() else cue)
    automaton.make_automaton()
    return automaton


def luhn_valid(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _iban_valid(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) sorted by kind as listed, then start; code points, end exclusive.

    Matches of a kind don't overlap, and a match that fails its check is
    dropped whole. Null and empty texts have none.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    last_at = 0
    for end, cue in _anchors().iter(text) if text else ():
        if cue == "digit":
            if end >= done["ip"]:
                if m := ADDRESS.match(text, end):
                    done["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                        found["ip"].append(m.span())
                else:
                    done["ip"] = DIGITS.match(text, end).end()
            if end >= done["card"] and (m := CARD.match(text, end)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn_valid(digits):
                    found["card"].append(m.span())
        elif cue == "+":
            if end >= done["phone"] and (m := PHONE.match(text, end)):
                done["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif cue == "@":
            start, floor = end, max(done["email"], last_at)
            while start > floor and text[start - 1] in LOCAL:
                start -= 1
            last_at = end + 1
            if start < end and (m := DOMAIN.match(text, end + 1)):
                done["email"] = m.end()
                found["email"].append((start, m.end()))
        elif cue == "://":
            if m := LOGIN.match(text, end + 1):
                found["login"].append(m.span())
        elif end >= done["iban"] and (m := IBAN.match(text, end + 1)):
            account = m[1].replace(" ", "")
            if _iban_valid(account):
                done["iban"] = m.end()
                found["iban"].append(m.span(1))
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def mask_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((a, -b, kind) for kind, a, b in find_personal_data(text)):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, -end)
    return "".join([*parts, text[at:]]) if parts else text


def personal_spans(text: Column) -> Column:
    """Spans as an array of ``kind:start:end``."""

    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[f"{k}:{a}:{b}" for k, a, b in find_personal_data(t)] for t in texts], dtype=object)

    return find(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_text(t) for t in texts], dtype=object)

    return docs.withColumn("text", mask("text"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: F.substring_index(s, ":", 1).isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.array_join(of_kinds(*BASE_KINDS), ","), 256).alias("base_sha256"),
        F.array_join("found", ",").alias("spans"))
