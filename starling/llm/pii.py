"""Personal data in texts, by patterns, checksums and the words around.

A pattern proposes spans, a validator confirms them (digit counts, Luhn for
payment cards, mod 97 for bank accounts, ranges for addresses), and words
nearby raise or lower the score.  Spans that reach `THRESHOLD` count.

E-mail and IP addresses, payment cards and phone numbers with a country code
carry enough in themselves: they never fall below the threshold, whatever
stands around them.  Bank accounts and IPv6 addresses are confirmed by their
form.  Phone numbers without a country code, identity numbers and cards inside
a longer run of digits look like many harmless numbers, so they need a word
nearby that names them.

Every pattern runs in time proportional to the text, also where a text is one
endless word or number.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from ipaddress import AddressValueError, IPv6Address
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starling.llm.common import map_batches, pick
from starling.llm.tokens import texts_of

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40  # looked at on either side of a span
CONTEXT = 0.4  # added for a word that names the kind, taken off for one that names another number
OTHER_NUMBERS = {"isbn", "invoice", "order", "serial", "version", "article", "tracking", "rechnung", "factura", "facture"}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, leftmost first.  Each @ is looked at once, with the run of characters before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def _spans(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (found.span() for found in compiled.finditer(text))


def _digits(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_ipv6(text: str) -> bool:
    try:
        return IPv6Address(text).is_global
    except AddressValueError:
        return False


def _is_identity_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    named_by: frozenset[str]
    certain: bool = False  # words nearby cannot take it below the threshold


PHONE_WORDS = frozenset("phone telephone tel call mobile cell fax whatsapp telefon handy anruf teléfono móvil téléphone portable".split())
CARD_WORDS = frozenset("card credit debit visa mastercard amex karte kreditkarte tarjeta carte".split())

# In the order in which spans are reported.  Possessive repeats and the look-behinds keep long runs of digits cheap.
KINDS = {
    "email": Kind(emails, lambda text: True, 0.9, frozenset({"email", "mail", "contact"}), True),
    "ip": Kind(_spans(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda text: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in text.split(".")),
               0.6, frozenset({"ip", "address", "host", "server"}), True),
    "card": Kind(_spans(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.7, CARD_WORDS, True),
    "phone": Kind(_spans(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 9 <= len(_digits(text)) <= 15, 0.7, PHONE_WORDS, True),
    "iban": Kind(_spans(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Z0-9])"), mod_97, 0.9,
                 frozenset({"iban", "account", "konto", "cuenta", "compte"})),
    "ipv6": Kind(_spans(r"(?<![0-9A-Fa-f:.])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}+(?![0-9A-Fa-f:])"), _is_ipv6, 0.6,
                 frozenset({"ip", "address", "host", "server"})),
    "card_in_number": Kind(_spans(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"), _is_card, 0.3, CARD_WORDS),
    "local_phone": Kind(_spans(r"(?<![\w+(.-])\(?[0-9]{2,5}\)?[ ./-][0-9](?:[ ./-]?[0-9]){4,10}+(?![\w-])"),
                        lambda text: 7 <= len(_digits(text)) <= 13, 0.2, PHONE_WORDS),
    "identity_number": Kind(_spans(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), _is_identity_number, 0.3,
                            frozenset({"ssn", "social", "security", "identity"})),
}
BASE_KINDS = [name for name, kind in KINDS.items() if kind.certain]


def _score(text: str, start: int, end: int, kind: Kind) -> float:
    around = text[max(start - CONTEXT_CHARACTERS, 0):start] + " " + text[end:end + CONTEXT_CHARACTERS]
    near = {word.lower() for word in WORD.findall(around)}
    score = kind.score + CONTEXT * bool(near & kind.named_by) - CONTEXT * bool(near & OTHER_NUMBERS)
    return round(min(max(score, THRESHOLD if kind.certain else 0.0), 1.0), 2)


def find(text: str) -> list[dict]:
    """Every span of personal data: kind, start, end (exclusive, in characters) and score; by kind, then by place."""
    found: list[dict] = []
    for name, kind in KINDS.items():
        # What a surer kind already covers is not reported again.
        surer = [] if kind.certain else sorted((s["start"], s["end"]) for s in found)
        starts, reach = [start for start, _ in surer], list(accumulate((end for _, end in surer), max))
        for start, end in kind.propose(text):
            before = bisect_left(starts, end)
            if kind.confirm(text[start:end]) and not (before and reach[before - 1] > start):
                score = _score(text, start, end, kind)
                if score >= THRESHOLD:
                    found.append({"kind": name, "start": start, "end": end, "score": score})
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; `spans` lists kind, start, end and score as `find` gives them.

    Null and empty texts have an empty list; repeated rows stay repeated.
    """
    rows = pick(docs, id=id_col, text=text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"), "spans": pa.array([find(text) for text in texts_of(batch.column("text"))], pa.list_(span))}

    return map_batches(rows, run, f"id {dict(rows.dtypes)['id']}, spans array<struct<kind:string,start:int,end:int,score:double>>")
