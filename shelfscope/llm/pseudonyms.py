"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value found in a text is replaced by another of the same format: a keyed
Feistel network permutes all values of that format.  Equal values therefore get
equal pseudonyms in all documents, different values different ones, and the
holder of the key can undo the change.  Card numbers keep a valid check digit,
IBANs their check sum, dates stay dates and addresses of hosts stay in range.

Defined results: a null text stays null and an empty one empty.  Values that
fail their validation (an octet over 255, a 31 February) are left alone, except
long digit runs, which are replaced whether their check digit is right or not.
Where a card number has short numbers beside it (an expiry date, a security
code), its check digit tells which groups of the run belong to it.
Likewise the check sum of an IBAN tells it from capitals that follow it.  A date
such as 05/31/1984 can only begin with its month, and so does its pseudonym; it is
linked with others written that way.  Rows that repeat an id are replaced each on its
own, and an empty table gives an empty result.
Everything around the values is kept byte for byte.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.common import WORKER_ROWS, map_arrow

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

# Card numbers have 16 digits, but for those that begin like this.
CARD_LENGTHS = {"34": 15, "37": 15, "30": 14, "36": 14, "38": 14}
LEAST_DIGITS = 13
LEAST_IBAN = 15

# Texts without any of these hold nothing to replace.
HINT = re.compile(r"[0-9@]")
VALUES = re.compile(
    r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |(?P<iban>(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
    |(?P<date>(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9]))
    |(?P<host>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9]))
    |(?P<phone>\+[0-9]{1,3}[\x20-]?(?:\([0-9]{1,4}\)[\x20-]?)?[0-9]{2,4}(?:[\x20-]?[0-9]{2,4}){1,4}(?![0-9]))
    |(?P<number>(?<![0-9A-Za-z])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9](?:[\x20-]?[0-9]){12,18})(?![0-9A-Za-z]))
    |(?P<local>(?<![0-9A-Za-z])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z]))
    """,
    re.VERBOSE,
)


def permute(value: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all digit lists with ``value[i] < sizes[i]``."""
    half = len(value) // 2
    sides = [0, 0]
    modulus = [prod(sizes[:half]), prod(sizes[half:])]
    for i, (digit, size) in enumerate(zip(value, sizes, strict=True)):
        sides[i >= half] = sides[i >= half] * size + digit
    shape = f"{kind}:{sizes}"
    for turn in range(ROUNDS):
        here, other = turn % 2, 1 - turn % 2
        mixed = hashlib.blake2b(f"{shape}:{turn}:{sides[other]}".encode(), key=key, digest_size=32).digest()
        sides[here] = (sides[here] + int.from_bytes(mixed, "big")) % modulus[here]
    out = []
    for i in range(len(value) - 1, -1, -1):
        sides[i >= half], digit = divmod(sides[i >= half], sizes[i])
        out.append(digit)
    return out[::-1]


def permute_characters(text: str, key: bytes, kind: str) -> str:
    """Digits, small and capital letters permuted; other characters stay."""
    sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), "") for c in text]
    found = [(s.index(c), len(s)) for c, s in zip(text, sets, strict=True) if s]
    if len(found) < 2:
        return text
    new = iter(permute([v for v, _ in found], [n for _, n in found], key, kind))
    return "".join(s[next(new)] if s else c for c, s in zip(text, sets, strict=True))


def luhn_sum(digits: str) -> int:
    """Zero for a number with a right check digit."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def card_place(text: str) -> tuple[int, int]:
    """Start and end of the card number in a run of digit groups.

    Of the parts with a right check digit, one of the usual length for its first
    digits comes first, then the longest.  Without any it is the whole run.
    """
    groups = [m.span() for m in re.finditer(r"[0-9]+", text)]
    found = []
    for i, (start, _) in enumerate(groups):
        for _, end in groups[i:]:
            digits = re.sub(r"[^0-9]", "", text[start:end])
            if len(digits) >= LEAST_DIGITS and luhn_sum(digits) == 0:
                found.append((len(digits) == CARD_LENGTHS.get(digits[:2], 16), len(digits), -start, end))
    if not found:
        return 0, len(text)
    _, _, start, end = max(found)
    return -start, end


def _long_number(text: str, key: bytes) -> str:
    digits = re.sub(r"[^0-9]", "", text)
    head = permute_characters(digits[:-1], key, "number")
    # The sum stays as it was, so valid numbers map to valid ones.
    last = (luhn_sum(digits) - luhn_sum(head + "0")) % 10
    new = iter(f"{head}{last}")
    return re.sub(r"[0-9]", lambda _: next(new), text)


def _date(text: str, key: bytes) -> str:
    day_first = f"%d{text[2]}%m{text[5]}%Y"
    month_first = f"%m{text[2]}%d{text[5]}%Y"
    for form in ("%Y-%m-%d",) if text[4] == "-" else (day_first, month_first):
        try:
            day = datetime.datetime.strptime(text, form).date().toordinal()
            break
        except ValueError:
            continue
    else:
        return text
    if not FIRST_DAY <= day <= LAST_DAY:
        return text
    day -= FIRST_DAY
    while True:  # walks on through the permutation until it is a day that can be written this way
        day = int("".join(map(str, permute([*map(int, f"{day:05d}")], [10] * 5, key, "date"))))
        if day > LAST_DAY - FIRST_DAY:
            continue
        new = datetime.date.fromordinal(FIRST_DAY + day)
        if form != month_first or new.day > 12:
            return form.replace("%Y", f"{new.year}").replace("%m", f"{new.month:02d}").replace("%d", f"{new.day:02d}")


def _host(text: str, key: bytes) -> str:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255 or ".".join(map(str, octets)) != text:
        return text
    return ".".join(map(str, permute(octets, [256] * 4, key, "host")))


def iban_end(text: str) -> int:
    """Where the IBAN at the start of ``text`` ends; 0 if there is none."""
    for end in [len(text), *(m.start() for m in reversed(list(re.finditer(" ", text))))]:
        plain = text[:end].replace(" ", "")
        if len(plain) >= LEAST_IBAN and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    body = permute_characters(plain[4:], key, "iban")
    check = 98 - int("".join(str(int(c, 36)) for c in f"{body}{plain[:2]}00")) % 97
    new = iter(f"{plain[:2]}{check:02d}{body}")
    return re.sub(r"[^ ]", lambda _: next(new), text)


def _email(text: str, key: bytes) -> str:
    name, _, top = text.rpartition(".")
    return f"{permute_characters(name, key, 'email')}.{top}"


def _local_phone(text: str, key: bytes) -> str:
    return permute_characters(text, key, "phone")


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+[0-9]{1,3}(?=[^0-9])|\+[0-9]", text)[0]
    return country + permute_characters(text[len(country) :], key, "phone")


REPLACE = {"email": _email, "iban": _iban, "date": _date, "host": _host, "phone": _phone, "number": _long_number, "local": _local_phone}


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not HINT.search(text):
        return text, 0
    parts, at, replaced = [], 0, 0
    while match := VALUES.search(text, at):
        start, end = match.span()
        if match.lastgroup == "number":
            first, last = card_place(match[0])
            start, end = start + first, start + last
        elif match.lastgroup == "iban":
            end = start + iban_end(match[0])
            if end == start:  # no IBAN, but what follows may hold other values
                parts.append(text[at : start + 4])
                at = start + 4
                continue
        new = REPLACE[match.lastgroup](text[start:end], key)
        replaced += new != text[start:end]
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), replaced


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the text with pseudonyms, and ``n_replaced``.

    ``key`` takes up to 64 bytes; only who holds it can link values back.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, WORKER_ROWS):
                batch = whole.slice(start, WORKER_ROWS)
                new = [(None, 0) if t is None else replace_values(t, key) for t in batch.column(1).to_pylist()]
                texts, replaced = zip(*new, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(replaced, pa.int64())], names=[id_col, text_col, "n_replaced"])

    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, `{text_col}` string, n_replaced bigint")
