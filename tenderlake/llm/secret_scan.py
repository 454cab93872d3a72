"""Secrets in texts: key patterns, and values near credential words that would be hard to guess.

The cost of guessing a value is that of its cheapest segmentation into words, dates, repeats,
alphabet and keyboard walks, and characters tried by brute force. Placeholders such as "changeme"
and words of prose are cheap; what costs more than a threshold is reported even where no key pattern matches.
"""

from __future__ import annotations

import re
from importlib.resources import files
from math import log10

from pyspark.sql import DataFrame

from tenderlake.llm.spans import Span, clear_of, find_spans, in_order

KINDS = ("assign", "access", "hex", "password")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# a quoted value ends at the next such quote, so no two searches for an end overlap and work stays linear
CONTEXT = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|login|(?:api|access|private|client)[ _-]?(?:key|secret))"""
    r"""["'`]?(?:\x20*+(?:=>|->|[:=])|\x20++is\x20)\x20*+(?:"([^"\n]{4,}+)"|'([^'\n]{4,}+)'|([^\s"'<>]{4,}))""",
    re.I | re.A,
)
CONTEXT_WORDS = ("pass", "pwd", "pin", "secret", "token", "credential", "login", "key")

# words often used in passwords and placeholders, most common first
WORDS = """password pass admin welcome login master secret user test guest hello love monkey dragon
 football baseball letmein sunshine princess shadow superman batman trustno access root qwerty abc
 change changeme default example sample none null true false your here token key value string
 summer winter spring autumn monday friday january december server database system home work""".split()
KEY_ROWS = ("abcdefghijklmnopqrstuvwxyz", "0123456789", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
# digits and signs that stand for letters
LEET = str.maketrans("013457@$!", "oleastasi")

#: log10 of the guesses from which a value counts as a secret.
HARD = 10.0
#: log10 of the guesses for any common word, and of those for the case of a letter where cases mix.
ANY_WORD, LETTER_CASE = 4.7, 0.3
#: log10 of the choices for where a segment ends and what it is.
SEGMENT = 0.7


def _steps() -> set[str]:
    return {pair for row in KEY_ROWS for walk in (row, row[::-1]) for pair in map("".join, zip(walk, walk[1:], strict=False))}


STEPS = _steps()
RANKS = {word: log10(i + 2) for i, word in enumerate(WORDS)}
# frequent words and stems of general text, most common first
COMMON = frozenset(files(__package__).joinpath("common_words.txt").read_text("utf-8").split())
LONGEST_WORD = max(map(len, COMMON.union(WORDS)))


def _brute(character: str) -> float:
    return 1.0 if character.isdigit() else 1.415 if character.isascii() and character.isalpha() else 1.52 if character.isascii() else 2.0


def guess_cost(value: str) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``; work is linear in its length."""
    low = value.lower()
    plain = low.translate(LEET)
    n = len(low)
    cost = [0.0] + [float("inf")] * n
    brute = [float("inf")] * (n + 1)  # cheapest way to reach a place inside a brute-force segment
    same = walk = 0  # where the repeat and the walk that reach this place begin
    for end in range(1, n + 1):
        last = low[end - 1]
        brute[end] = min(brute[end - 1], cost[end - 1] + SEGMENT) + _brute(last)
        cost[end] = min(cost[end], brute[end])
        if end > 1:
            same = same if last == low[end - 2] else end - 1
            walk = walk if low[end - 2 : end] in STEPS else end - 1
        for start, choices in ((same, 95), (walk, 60)):
            if end - start >= 3:
                cost[end] = min(cost[end], cost[start] + SEGMENT + log10(choices * (end - start)))
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if low[start:end] in COMMON:
                part = value[start:end]
                mixed = not (part.islower() or part.isupper() or part[1:].islower())
                cost[end] = min(cost[end], cost[start] + SEGMENT + ANY_WORD + mixed * LETTER_CASE * len(part))
            for form, more in ((low, 0.0), (plain, 0.5)):
                if (rank := RANKS.get(form[start:end])) is not None:
                    case = 0.0 if value[start:end] == low[start:end] else 0.5
                    cost[end] = min(cost[end], cost[start] + SEGMENT + rank + more + case)
        if date := DATE.match(low, end - 1):  # dates begin here and reach forward
            to = date.end()
            cost[to] = min(cost[to], cost[end - 1] + SEGMENT + (2.0 if to - end < 5 else 4.6))
    return cost[n]


def plain_secrets(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost matches of each key pattern that are long enough, as (start, end)."""
    low = text.lower()
    return {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if any(w in low for w in ASSIGN_WORDS) else [],
        "access": [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 16],
        "hex": [m.span() for m in HEX.finditer(text)],
    }


def secrets(text: str) -> list[Span]:
    """All spans of one text, by start: key patterns, and hard values that overlap none of them."""
    plain = plain_secrets(text)
    spans = [Span(*span, kind, True) for kind, found in plain.items() for span in found]
    low = text.lower()
    if any(w in low for w in CONTEXT_WORDS):
        values = [(m.span(m.lastindex), m[m.lastindex]) for m in CONTEXT.finditer(text)]
        hard = [(start, start + len(v)) for (start, _), value in values if (v := value.rstrip(".,;:)")) and guess_cost(v) >= HARD]
        spans += [Span(*span, "password", False) for span in clear_of(hard, sorted(s[:2] for s in spans))]
    return in_order(spans, KINDS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: ``doc_id`` and ``spans`` (kind, start, end, plain).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no
    spans; repeated rows are reported each by itself. The work is one scan without a shuffle.
    """
    return find_spans(docs, secrets)
