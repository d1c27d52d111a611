"""Format-preserving pseudonyms for personal data, by a keyed Feistel permutation.

A number or date that passes its own validity rule is read as one number in the range
of all values of its format, moved within that range by a Feistel network, and written back in
the same layout.  Equal values thus get equal pseudonyms in every document, different values different
ones, and nobody without the key can tell which was which.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections import Counter
from datetime import date, timedelta
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.tables import read

KINDS = ("email", "iban", "date", "ip", "ssn", "phone", "card")
#: Looked for from left to right; earlier kinds win at the same place.
PATTERN = re.compile(r"""(?<![A-Za-z0-9])(?:
    (?P<email>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)
  | (?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
  | (?P<date>[0-9]{4}(?P<ymd>[-/.])[0-9]{1,2}(?P=ymd)[0-9]{1,2} | [0-9]{1,2}(?P<dmy>[-/.])[0-9]{1,2}(?P=dmy)[0-9]{4})
  | (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
  | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
  | (?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}
            | \([0-9]{3}\)[ ]?[0-9]{3}[ .-][0-9]{4} | [0-9]{3}(?P<between>[.-])[0-9]{3}(?P=between)[0-9]{4})
  | (?P<card>[0-9](?:[ -]?[0-9]){12,18})
)(?:(?![A-Za-z0-9]) | (?(date)(?=T[0-9])|(?!)))""", re.VERBOSE)

#: How cards are written.  Only these count within a longer row of digits, so that tables of numbers stay.
CARD_LAYOUT = re.compile(r"""[0-9]{13,19} | [0-9]{4}(?:[ -][0-9]{4}){2,3}[ -][0-9]{1,4}
  | [0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5} | [0-9]{4}(?:[ -][0-9]{3}){3}""", re.VERBOSE)

#: Length of an international bank account number by country.
IBAN_LENGTH = {code: int(n) for code, n in re.findall("([A-Z]{2})([0-9]{2})", """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27
    GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24
    ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 TN24 TR26 UA29 VA22
    VG24 XK20""")}

#: Country calling codes of one or two digits; all others have three.
SHORT_CALLING_CODES = set("""1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65
    66 81 82 84 86 90 91 92 93 94 95 98""".split())
#: Most digits of a phone number after the calling code, where that isn't 11.
NATIONAL_DIGITS = {"1": 10, "7": 10, "27": 9, "31": 9, "32": 9, "33": 9, "34": 9, "36": 9, "40": 9, "41": 9, "44": 10, "45": 8,
                   "46": 9, "47": 8, "48": 9, "52": 10, "56": 9, "57": 10, "61": 9, "65": 8, "66": 9, "81": 10, "82": 10,
                   "90": 10, "91": 10, "351": 9, "353": 9, "420": 9, "421": 9}

FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


def permuted(value: int, size: int, key: bytes, tweak: str, rounds: int = 8) -> int:
    """`value` moved within 0 .. size - 1; one to one for a given key and tweak."""
    a = isqrt(max(0, size - 1)) + 1
    wide = (a * a).bit_length() // 8 + 9
    while True:
        left, right = divmod(value, a)
        for i in range(rounds):
            mark = hashlib.blake2b(f"{tweak}:{size}:{i}:{right}".encode(), key=key, digest_size=min(64, wide)).digest()
            left, right = right, (left + int.from_bytes(mark)) % a
        value = left * a + right
        if value < size:  # a value beyond the range is moved again
            return value


def _characters(text: str, key: bytes, tweak: str) -> str:
    """Letters become letters of the same case, digits digits; other characters stay."""
    bases = [(c, 10 if c.isdigit() else 26, "0" if c.isdigit() else "a" if c.islower() else "A")
             for c in text if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for c, base, zero in bases:
        value, size = value * base + ord(c) - ord(zero), size * base
    value, out = permuted(value, size, key, tweak), []
    for _, base, zero in reversed(bases):
        value, digit = divmod(value, base)
        out.append(chr(ord(zero) + digit))
    return "".join(out.pop() if c.isascii() and c.isalnum() else c for c in text)


def _refill(layout: str, digits: str) -> str:
    """`layout` with its letters and digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in layout)


def _luhn(digits: str) -> int:
    """Zero if the last digit is the right check digit; else how much it is too small."""
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _mod97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _email(text, key):
    name, _, host = text.partition("@")
    return f"{_characters(name, key, 'email@' + host.lower())}@{host}" if re.search("[A-Za-z0-9]", name) else None


def _iban(text, key):
    bare = text.replace(" ", "")
    if len(bare) != IBAN_LENGTH.get(bare[:2], max(15, min(34, len(bare)))) or _mod97(bare) != 1:
        return None
    body = _characters(bare[4:], key, "iban" + bare[:2])
    return _refill(text, f"{bare[:2]}{98 - _mod97(bare[:2] + '00' + body):02d}{body}")


def _date(text, key):
    parts = re.split("[-/.]", text)
    for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            moved = permuted((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date")
            new = FIRST_DAY + timedelta(moved)
            padded = all(len(p) > 1 for p in parts)
            for i, n in zip(order, (new.year, new.month, new.day)):
                parts[i] = f"{n:02d}" if padded else str(n)
            return re.search("[-/.]", text)[0].join(parts)
    return None


def _ip(text, key):
    try:
        return str(ipaddress.IPv4Address(permuted(int(ipaddress.IPv4Address(text)), 2**32, key, "ip")))
    except ValueError:
        return None


def _ssn(text, key):
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    area, group, serial = int(text[:3]), int(text[4:6]) - 1, int(text[7:]) - 1
    n = permuted(((area - 1 - (area > 666)) * 99 + group) * 9999 + serial, 898 * 99 * 9999, key, "ssn")
    area = n // (99 * 9999) + 1
    return f"{area + (area >= 666):03d}-{n // 9999 % 99 + 1:02d}-{n % 9999 + 1:04d}"


def _calling_code(text):
    """The calling code that a phone number starts with, without its plus; national numbers are taken to be of +1."""
    digits = re.sub("[^0-9]", "", text[:6])
    return next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CALLING_CODES), digits[:3]) if text[0] == "+" else "1"


def _phone(text, key, most=None):
    """`most` is the number of digits that may follow the calling code, if not as many as any number may have."""
    code = _calling_code(text)
    national = text[re.match(r"\+?" + r"[ .-]?".join(code), text).end():] if text[0] == "+" else text
    if not 6 <= sum(c.isdigit() for c in national) <= (most or 15 - len(code)):
        return None
    return text[:len(text) - len(national)] + _characters(national, key, "phone" + code)


def _card(text, key):
    digits = re.sub("[ -]", "", text)
    if _luhn(digits) or len(set(digits)) == 1:
        return None
    body = digits[0] + _characters(digits[1:-1], key, "card" + digits[0])
    return _refill(text, body + str(_luhn(body + "0")))


def _card_at_start(text, key, part):
    """The valid card that `text` starts with, and its pseudonym; `part` tells that digits precede it.

    The usual length for its first digits is tried before the others, from the longest on.
    """
    usual = {"34": 15, "37": 15, "30": 14, "36": 14, "38": 14}.get(re.sub("[ -]", "", text[:3])[:2], 16)
    for end in sorted(_ends(text, " -"), key=lambda end: sum(c.isdigit() for c in text[:end]) != usual):
        if CARD_LAYOUT.fullmatch(text, 0, end) or end == len(text) and not part:
            new = _card(text[:end], key)
            if new is not None:
                return text[:end], new
    return text, None


def _ends(text, separators):
    """The length of `text`, then where its separators are, from the last to the first."""
    return len(text), *(i for i in reversed(range(len(text))) if text[i] in separators)


def _iban_at_start(text, key, part):
    """The valid account number that `text` starts with, and its pseudonym; more words may follow it."""
    return next(((text[:end], new) for end in _ends(text, " ") if (new := _iban(text[:end], key))), (text, None))


def _phone_at_start(text, key, part):
    """The longest phone number that `text` starts with and that its country can have, and its pseudonym.

    Without one the whole text counts, if it isn't too long for any country: better a strange number replaced than left.
    """
    most = NATIONAL_DIGITS.get(_calling_code(text), 11)
    found = ((text[:end], new) for end in _ends(text, " .-") if (new := _phone(text[:end], key, most)))
    return next(found, (text, _phone(text, key)))


_MAKERS = {"email": _email, "date": _date, "ip": _ip, "ssn": _ssn}
#: Kinds whose pattern may run on into what follows.
_MAKERS_AT_START = {"iban": _iban_at_start, "phone": _phone_at_start, "card": _card_at_start}


def pseudonymized(text: str, key: bytes) -> tuple[str, Counter]:
    """The text with its personal data replaced, and how many of each kind there were."""
    found, out, done, at, refused = Counter(), [], 0, 0, 0
    if not re.search("[0-9@]", text):
        return text, found
    while m := PATTERN.search(text, at):
        kind, old, at = m.lastgroup, m[0], m.end()
        if kind in _MAKERS_AT_START:
            old, new = _MAKERS_AT_START[kind](old, key, m.start() < refused)
            if new is None:  # something else may start at the next separator
                refused, at = at, m.start() + re.match("[^A-Za-z0-9]*[A-Za-z0-9]+", old).end()
        else:
            new = _MAKERS[kind](old, key)
        if new is not None:
            out += [text[done:m.start()], new]
            done = at = m.start() + len(old)
            found[kind] += 1
    return "".join(out) + text[done:], found


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """One row per row of `docs`: doc_id, text with pseudonyms, n_replaced, and a count for each kind.

    E-mail names, IBANs, dates from 1900 to 2099, IPv4 addresses, US social security numbers, phone
    numbers and payment cards are replaced where valid; everything else stays as it is.  Null texts stay null, and rows
    that repeat are replaced alike.
    """
    def replaced(batches):
        for batch in batches:
            pairs = [(None, Counter()) if t is None else pseudonymized(t, key) for t in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "text": [t for t, _ in pairs]})
            out["n_replaced"] = [found.total() for _, found in pairs]
            for kind in KINDS:
                out[f"n_{kind}"] = [found[kind] for _, found in pairs]
            yield out

    counts = ", ".join(f"n_{kind} int" for kind in KINDS)
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        replaced, f"doc_id string, text string, n_replaced int, {counts}")
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pseudonymized_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """`pseudonymize` over the whole `documents` table.

    Give a secret `key` of up to 64 bytes to keep links between runs; otherwise each run draws its own.
    """
    return pseudonymize(read(spark, folder, "documents"), key or secrets.token_bytes(32))
