"""Personal data in texts: patterns propose, checksums confirm, context decides.

Patterns find the candidate spans.  Card numbers must pass the Luhn check and bank
accounts (IBAN) the mod-97 check.  Each span gets a score, which words near it
raise or lower.  E-mail addresses, IP addresses, card and phone numbers are kept
whatever their context; other kinds only with a score of ``KEEP`` or more.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
KEEP = 0.6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Length of a bank account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
# What follows country and check digits, by the length of the whole number.
_ACCOUNT = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}\b") for n in set(IBAN_LENGTHS.values())}

_NEAR = 40  # characters before and after a span in which context words count
# Words that speak for a kind of data, and words that speak for something else.
_SUPPORT = {
    "email": re.compile(r"(?i)mail|contact|write to"),
    "ip": re.compile(r"(?i)\bip\b|address|host|login"),
    "card": re.compile(r"(?i)card|visa|master|credit|payment"),
    "phone": re.compile(r"(?i)phone|\btel|call|mobile|fax"),
    "iban": re.compile(r"(?i)iban|account|bank|transfer"),
    "ssn": re.compile(r"(?i)\bssn\b|social security"),
}
# The latter are labels, which stand before their number.
_AGAINST = re.compile(r"(?i)version|isbn|order no|invoice no|part no|example")
_BASE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}

_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def luhn(digits: str) -> bool:
    """Luhn check of card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Check digits of an IBAN without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    # Starting from each "@" keeps long runs of address characters linear.
    past = 0
    for match in _AT_DOMAIN.finditer(text):
        at = match.start()
        local = text[max(past, text.rfind("@", 0, at) + 1) : at]
        length = len(local) - len(local.rstrip(_LOCAL))
        if length:
            past = match.end()
            yield at - length, past


def _ips(text: str):
    for match in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in match.group().split("."))):
            yield match.span()


def _cards(text: str):
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield match.span()


def _phones(text: str):
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
            yield match.span()


def _ibans(text: str):
    past = 0
    for match in _IBAN.finditer(text):
        length = IBAN_LENGTHS.get(match.group(1))
        rest = _ACCOUNT[length].match(text, match.end()) if length and match.start() >= past else None
        if rest and mod97(text[match.start() : rest.end()].replace(" ", "")):
            past = rest.end()
            yield match.start(), past


def _ssns(text: str):
    return (match.span() for match in _SSN.finditer(text))


_FIND = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "ssn": _ssns}


def find_personal_data(text: str) -> list[dict]:
    """Spans of a text by kind, then start; ``end`` is exclusive, both in code points."""
    spans = []
    for kind in KINDS:
        for start, end in _FIND[kind](text):
            before, after = text[max(0, start - _NEAR) : start], text[end : end + _NEAR]
            support = _SUPPORT[kind].search(before) or _SUPPORT[kind].search(after)
            score = _BASE[kind] + 0.3 * bool(support) - 0.3 * bool(_AGAINST.search(before))
            if kind in KINDS[:4] or score >= KEEP:
                spans.append({"kind": kind, "start": start, "end": end, "score": min(1.0, max(0.0, round(score, 2)))})
    return spans


def redact(text: str) -> str:
    """The text with every span replaced by its kind, such as ``[EMAIL]``."""
    out, past = [], 0
    for span in sorted(find_personal_data(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= past:
            out += [text[past : span["start"]], f"[{span['kind'].upper()}]"]
        past = max(past, span["end"])
    return "".join(out) + text[past:] if out else text


def personal_data(text: Column | str) -> Column:
    """Column of the spans ``array<struct<kind, start, end, score>>``; null texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([find_personal_data(t or "") for t in texts.to_pylist()], _SPANS)

    return found(text)


def redacted(text: Column | str) -> Column:
    """Column of the texts without personal data; null stays null."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t) for t in texts.to_pylist()], pa.string())

    return cleaned(text)
