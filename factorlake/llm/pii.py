"""Personal data and secrets in texts: found by pattern, confirmed by checksum or context.

Patterns propose spans; validators (number ranges, Luhn, mod 97, digit counts)
drop false ones; weaker proposals count only if a telling word stands just
before them. All patterns take time in proportion to the text, also on long
runs of digits or letters.

Defined results: a null text is empty and has no spans. Spans are code points,
end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from factorlake.llm.words import limit_batches

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "secret", "national_id", "local_phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The look-behind starts a match only where a run of digits begins, which keeps the search linear.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
SECRET = re.compile(r"[=:]\s?[\"']?([A-Za-z0-9_/+.-]{12,})")
NATIONAL_ID = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"[0-9](?<![0-9+-][0-9])[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Words just before a span that make it likelier.
CONTEXT = {
    "secret": re.compile(r"(?i)(?:token|password|passwd|pwd|secret|api[_ -]?key|access[_ -]?key)[\"']?\s?$"),
    "national_id": re.compile(r"(?i)\b(?:ssn|social security|national id|tax id)\b"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|mobile|fax)\b"),
}
CONTEXT_CHARS = 40
# How sure a validated proposal is by itself; a context word adds CONTEXT_GAIN.
SURE = {"iban": 0.9, "secret": 0.2, "national_id": 0.3, "local_phone": 0.3}
CONTEXT_GAIN = 0.5
LEAST_SCORE = 0.6

# Characters of a bank account number by country, so that a word after it isn't taken for a part of it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern(length: int) -> re.Pattern[str]:
    """So many characters, with or without a space after every fourth."""
    rest = f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else ""
    return re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}{rest}\b")


IBANS = {country: _iban_pattern(length) for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}

SPANS = "n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, searched outwards from each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = LOCAL_PART.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local.end(), domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, each of its country's length."""
    free = 0
    for start in IBAN_START.finditer(text):
        pattern = IBANS.get(start[1])
        m = pattern.match(text, start.start()) if pattern and start.start() >= free else None
        if m and mod97(m[0].replace(" ", "")):
            free = m.end()
            yield m.span()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Emails, IPv4 addresses, payment cards and international phone numbers."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()


def _proposals(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Validated further spans, and where the context before each ends."""
    for start, end in _ibans(text):
        yield "iban", start, end, start
    for m in SECRET.finditer(text):
        if re.search("[0-9]", m[1]):
            yield "secret", *m.span(1), m.start()
    for kind, pattern in (("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span(), m.start()


def added_spans(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Bank accounts, secrets, national ids and local phone numbers beside the base spans.

    A secret may hold digits that look like a base span; it counts unless that span covers it.
    """
    for kind, start, end, before in _proposals(text):
        context = CONTEXT.get(kind)
        told = bool(context and context.search(text[max(0, before - CONTEXT_CHARS) : before]))
        if kind == "secret":
            known = any(s <= start and end <= e for _, s, e in base)
        else:
            known = any(s < end and start < e for _, s, e in base)
        if SURE[kind] + CONTEXT_GAIN * told >= LEAST_SCORE and not known:
            yield kind, start, end


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Base spans and added spans, each by kind as listed, then by start."""
    base = list(base_spans(text or ""))
    return base, list(added_spans(text or "", base))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _span_columns(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base, added = find_spans(text)
        kinds = [s[0] for s in base]
        rows.append((*map(kinds.count, BASE_KINDS), _joined(base), _joined(base + added)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SPANS.split(", ")])


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind, such as <EMAIL>; overlapping spans as one."""
    if text is None:
        return None
    base, added = find_spans(text)
    parts, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in base + added):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, -end)
    return "".join(parts) + text[done:] if parts else text


def detect_personal_data(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the base spans and all spans of every document."""
    limit_batches(docs.sparkSession)
    found = F.pandas_udf(_span_columns, SPANS)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        *[f"found.n_{k}" for k in BASE_KINDS],
        F.sha2(F.col("found.base_spans"), 256).alias("base_sha256"),
        "found.spans",
    )


def redacted(text: Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data and secrets replaced in their texts."""
    limit_batches(docs.sparkSession)
    return docs.withColumn("text", redacted(docs["text"]))
