"""Find and mask personal data, starting from the characters that give it away.

One pass with an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits and words such as "password". From each, a small parser grows the span
to its bounds and validates it, so that text without anchors costs only that
pass. Kinds, in the order in which spans are listed:

* ``email``: a local part and a domain of two labels or more;
* ``ip``: four numbers up to 255, joined by full stops;
* ``card``: 16 to 19 digits in groups, with a valid check digit;
* ``phone``: a plus sign and 8 to 15 digits, with usual separators;
* ``iban``: an account number after the word IBAN, with valid check digits;
* ``secret``: the value given to a password, token or key.

Spans of one kind don't overlap. A span that fails validation is dropped, and
the search goes on behind it; for account numbers, behind the word IBAN.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = frozenset("0123456789")
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ :]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
#: Characters of an account number by country.
IBAN_LENGTHS = {
    entry[:2]: int(entry[2:])
    for entry in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 "
        "FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 "
        "LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 "
        "SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}
SECRET = re.compile(r"""["']?\s?[:=]\s?["']?([A-Za-z0-9_+/.=~-]{8,})""")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "access_key")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in DIGITS]


def _valid_card(text: str) -> bool:
    digits = _digits(text)
    doubled = (d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _valid_iban(plain: str) -> bool:
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account(text: str) -> str:
    """The account number at the start of ``text``, which may go on with other
    words in capitals or numbers; empty if there is none.

    It is as long as its country sets. For an unknown country, it is the longest
    row of groups with valid check digits.
    """
    groups, length = text.split(" "), IBAN_LENGTHS.get(text[:2])
    for n in range(len(groups), 0, -1):
        plain = "".join(groups[:n])
        if (len(plain) == length if length else len(plain) >= 15) and _valid_iban(plain):
            return " ".join(groups[:n])
    return ""


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, kind)
    for cue, kind in [("iban", "iban"), *((c, "secret") for c in SECRET_CUES)]:
        for spelling in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(spelling, kind)
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each span, in code points."""
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    run_end = 0  # of the last run of digits tried as an address

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= done["card"] and (m := CARD.match(text, at)):
                keep("card", at, m.end(), _valid_card(m[0]))
            if at >= max(done["ip"], run_end):
                if m := IP.match(text, at):
                    keep("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")))
                else:
                    run_end = at + 1
                    while text[run_end : run_end + 1] in DIGITS:
                        run_end += 1
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                keep("email", start, m.end(), True)
        elif anchor == "phone":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                keep("phone", at, m.end(), 8 <= len(_digits(m[0])) <= 15)
        elif anchor == "iban":
            if at >= done["iban"] and (m := IBAN.match(text, at + 1)) and (number := _account(m[1])):
                keep("iban", m.start(1), m.start(1) + len(number), True)
        elif at >= done["secret"] and (m := SECRET.match(text, at + 1)):
            keep("secret", *m.span(1), True)
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask(text: str) -> str:
    """The text with each span, or each run of overlapping ones, replaced by
    the kind of the span that begins it, as in ``<EMAIL>``."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def private_spans(text: Column) -> Column:
    """The spans of each text by kind and start; none for null and empty texts."""

    @F.arrow_udf(SPANS)
    def find_private_spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = ([dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in texts)
        return pa.array(found, kind)

    return find_private_spans(text)


def masked(text: Column) -> Column:
    """Each text with its personal data masked; null stays null."""

    @F.arrow_udf("string")
    def mask_private_data(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return mask_private_data(text)
