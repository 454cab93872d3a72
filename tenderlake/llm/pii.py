"""Personal data in texts, in plain form and in disguise.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Texts
with anything that can be a disguise are then rewritten: look-alike letters, invisible characters, spelled digits
and "at" and "dot" become what they stand for, while every rewritten character remembers where it
came from. What the same patterns find there, beyond the plain spans, is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame

from tenderlake.llm.spans import Span, clear_of, find_spans, in_order

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin at the first digit of a run, which keeps long runs linear
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, and the Latin letters they look like
LOOKALIKES = dict(zip("авеіјкмнорсѕтухԁԛԝАВЕІЈКМНОРСЅТУХαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abeijkmhopcstyxdqwABEIJKMHOPCSTYXaikvoptuxABEZHIKMNOPTYX", strict=True))
INVISIBLE = "­​‌‍⁠﻿"
# full-width forms, mathematical letters and digits, and Arabic-Indic digits
OTHER_FORMS = "！-～\U0001d400-\U0001d7ff٠-٩۰-۹"
ODD = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}{OTHER_FORMS}]")

DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = rf"(?:{'|'.join(DIGITS)})\b"
_DOT = r"(?: ?[\[({<]\s?(?:dot|\.)\s?[\])}>] ?| dot )"
REWRITE = re.compile(
    rf"(?P<at> ?[\[({{<]\s?(?:at|@)\s?[\])}}>] ?| at (?=[a-z0-9-]+{_DOT}[a-z0-9]))|(?P<dot>{_DOT})"
    rf"|\b(?P<digit>{_DIGIT})(?: +(?={_DIGIT}))?|(?P<plus>\bplus )(?=[0-9]|{_DIGIT})|(?P<odd>{ODD.pattern})",
    re.I,
)


def _emails(text: str) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            out.append((start, done))
        at = text.find("@", max(at + 1, done))
    return out


def _luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _numbers(pattern: re.Pattern, text: str, least: int, most: int) -> list[tuple[tuple[int, int], str]]:
    found = ((m.span(), re.sub("[^0-9]", "", m[0])) for m in pattern.finditer(text))
    return [(span, digits) for span, digits in found if least <= len(digits) <= most]


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost matches of each kind that pass its check, as (start, end)."""
    return {
        "email": _emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))],
        "card": [span for span, digits in _numbers(CARD, text, 12, 19) if _luhn(digits)],
        "phone": [span for span, _ in _numbers(PHONE, text, 9, 15)],
    }


def _ascii_form(character: str) -> str:
    if character in INVISIBLE:
        return ""
    form = LOOKALIKES.get(character) or unicodedata.normalize("NFKC", character)
    form = LOOKALIKES.get(form, form)
    return str(unicodedata.decimal(form)) if len(form) == 1 and form.isdecimal() else form


class Rewritten:
    """A text with its disguises undone, and the way back to the source."""

    def __init__(self, source: str) -> None:
        parts: list[str] = []
        self.at, self.source, self.changed = [0], [0], [False]  # of each part
        self.length, done = 0, 0

        def add(part: str, start: int, changed: bool) -> None:
            if part:
                self.at.append(self.length)
                self.source.append(start)
                self.changed.append(changed)
                parts.append(part)
                self.length += len(part)

        for m in REWRITE.finditer(source):
            add(source[done : m.start()], done, False)
            rule = m.lastgroup
            new = {"at": "@", "dot": ".", "plus": "+"}.get(rule) or (DIGITS[m["digit"].lower()] if rule == "digit" else _ascii_form(m[0]))
            add(new, m.start(), True)
            done = m.end()
        add(source[done:], done, False)
        self.text = "".join(parts)
        self.ends = [*self.source[1:], len(source)]

    def back(self, start: int, end: int) -> tuple[int, int] | None:
        """The source span of a span of the rewritten text, or None if nothing in it was rewritten."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        if not any(self.changed[first : last + 1]):
            return None
        left = self.source[first] + (0 if self.changed[first] else start - self.at[first])
        return left, self.ends[last] if self.changed[last] else self.source[last] + end - self.at[last]


def personal_data(text: str) -> list[Span]:
    """All spans of one text, by start: the plain ones, then those in disguise that overlap none
    of the same kind."""
    plain = plain_spans(text)
    spans = [Span(*span, kind, True) for kind in KINDS for span in plain[kind]]
    if REWRITE.search(text):
        new = Rewritten(text)
        for kind, found in plain_spans(new.text).items():
            hidden = [span for start, end in found if (span := new.back(start, end))]
            for start, end in clear_of(hidden, plain[kind]):
                found = text[start:end].rstrip()
                spans.append(Span(start, start + len(found) if found else end, kind, False))
    return in_order(spans, KINDS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: ``doc_id`` and ``spans`` (kind, start, end, plain).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no
    spans; repeated rows are reported each by itself. The work is one scan without a shuffle.
    """
    return find_spans(docs, personal_data)
