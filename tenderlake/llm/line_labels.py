"""Quality rules for whole texts, and a label for each of their lines: content or boilerplate.

The lines of a text form a chain. A conditional random field scores each line by its form and each
step by whether the label changes; the labels with the greatest total score (Viterbi) are the
text's. A text is kept if it passes the plain rules and most of it is content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenderlake.llm.words import segment_hashes, shingles, slices, split_words

#: At most so many labelled documents, chosen by hash, train the field, each by up to TRAIN_LINES lines in a row.
TRAINED_ON, TRAIN_LINES = 4_000, 40
#: Lines that are trained as one chain, passes over them, and the pull of all weights towards 0.
CHAIN, PASSES, SHRINK = 25, 150, 1e-5
#: Words in a window that counts as repeated if a text has it twice.
WINDOW = 8
FEATURES = ("symbols", "capitals", "digits", "signs_alone", "same_word", "copy", "word_length", "words", "always")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Lines:
    """The lines with a word of a run of texts: text i owns lines ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    chars: np.ndarray  # code points in each line's words
    features: np.ndarray  # a row per line
    counts: dict[str, np.ndarray]  # by text


def _twice(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items their owner has more than once, and which of these aren't the first."""
    order = np.lexsort((hashes, owner))
    same = (np.diff(hashes[order]) == 0) & (np.diff(owner[order]) == 0)
    again, any_of = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order[1:]] = same
    any_of[order[1:]] |= same
    any_of[order[:-1]] |= same
    return any_of, again


def measure_lines(column: pa.Array) -> Lines:
    words = split_words(column)
    data, n = words.data, len(words.starts)
    texts = len(column)
    owner = np.repeat(np.arange(texts), np.diff(words.offsets))

    def in_words(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return sums[words.ends] - sums[words.starts]

    between = lambda low, high: (data >= low) & (data <= high)
    letter = between(65, 90) | between(97, 122) | (data >= 128)
    plain = letter | between(48, 57) | np.isin(data, np.frombuffer(b".,;:'\"-?()", np.uint8))
    chars = in_words(~between(128, 191))  # all bytes but those that continue a character
    signs = np.append(0, np.cumsum(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))))

    runs, at = shingles(words, WINDOW)
    run_owner = np.repeat(np.arange(texts), np.diff(at))
    first = words.offsets[run_owner] + np.arange(len(runs)) - at[run_owner]
    first = first[_twice(run_owner, runs)[0]]
    covered = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(first + WINDOW, minlength=n + 1))[:n] > 0

    heads = np.unique(np.concatenate([words.texts[:-1], np.flatnonzero(data == 10) + 1]))
    heads = heads[heads < len(data)]
    filled, start = np.unique(np.searchsorted(heads, words.starts, "right") - 1, return_index=True)
    count = np.diff(np.append(start, n))
    lengths = np.diff(np.append(heads, len(data)))
    inside = np.zeros(len(heads), bool)
    inside[filled] = True
    inside = np.repeat(inside, lengths) & (data != 10)
    kept = np.append(0, np.cumsum(inside))
    by_line = lambda values: np.add.reduceat(values, start) if n else np.zeros(0)
    line_owner = owner[start]
    copies = _twice(line_owner, segment_hashes(data[inside], kept[heads[filled]]))[1] if n else np.zeros(0, bool)

    line_chars = by_line(chars)
    size = np.maximum(by_line(words.ends - words.starts), 1)
    same = np.append(False, (np.diff(words.hashes) == 0) & (np.diff(owner) == 0))[:n]
    shares = [by_line(in_words(mask)) / size for mask in (~plain & (data > 32), between(65, 90), between(48, 57))]
    alone = by_line((in_words(letter | between(48, 57)) == 0).astype(float)) / count
    features = [*shares, alone, by_line(same.astype(float)) / count, copies, np.log1p(line_chars / count), np.log1p(count), np.ones(len(start))]
    total = lambda values, of: np.bincount(of, values, texts).astype(np.int64)
    counts = [np.diff(words.offsets), total(chars, owner), np.diff(signs[words.texts]), total(copies, line_owner), total(covered, owner)]
    return Lines(np.searchsorted(line_owner, np.arange(texts + 1)), line_chars, np.stack(features, axis=1).astype(float), dict(zip(COUNTS, counts, strict=True)))


@dataclass
class Field:
    """A linear-chain conditional random field with two labels; 1 is content."""

    weights: np.ndarray  # a line's gain as content over boilerplate, by feature
    steps: np.ndarray  # gain of each label after each label

    def labels(self, features: np.ndarray) -> list[int]:
        """The labels with the greatest total score."""
        (stay, enter), (leave, go_on) = self.steps.tolist()
        waste, content, before = 0.0, 0.0, []
        for i, gain in enumerate((features @ self.weights).tolist()):
            if i:
                before.append((int(content + leave > waste + stay), int(content + go_on >= waste + enter)))
                waste, content = max(waste + stay, content + leave), max(waste + enter, content + go_on)
            content += gain
        labels = [int(content >= waste)] if len(features) else []
        for step in reversed(before):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_field(features: np.ndarray, content: np.ndarray) -> Field:
    """Train on lines in order (CHAIN lines make a chain), by the gradient of their likelihood."""
    chains = max(1, len(content) // CHAIN)
    length = min(CHAIN, len(content))
    x, y = features[: chains * length].reshape(chains, length, -1), content[: chains * length].reshape(chains, length).astype(int)
    scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
    x = x / scale
    weights, steps = np.zeros(x.shape[2]), np.zeros((2, 2))
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    pace = [np.full(weights.shape, 1e-8), np.full(steps.shape, 1e-8)]
    for _ in range(PASSES):
        score = np.zeros((chains, length, 2))
        score[:, :, 1] = x @ weights
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
            s = length - 1 - t
            after = score[:, s + 1] + back[:, s + 1]
            back[:, s] = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole)
        pair = ahead[:, :-1, :, None] + steps + (score + back)[:, 1:, None, :]
        moved = np.exp(pair - whole[:, :, None, None]).sum(axis=(0, 1))
        slopes = [np.einsum("ct,ctf->f", y - chance, x) / y.size - SHRINK * weights, (seen - moved) / y.size - SHRINK * steps]
        for value, slope, speed in zip((weights, steps), slopes, pace, strict=True):
            speed += slope * slope
            value += 0.5 * slope / np.sqrt(speed)
    return Field(weights / scale, steps)


def _labelled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns in and out: place, quality, text; place, quality, features of lines in a row."""
    for batch in batches:
        for part in slices(batch, "text"):
            lines = measure_lines(part.column(2))
            rows = []
            for i, place in enumerate(part.column(0).to_pylist()):
                low, high = lines.offsets[i], lines.offsets[i + 1]
                low += place % max(1, high - low - TRAIN_LINES + 1)
                rows.append(lines.features[low : min(high, low + TRAIN_LINES)].ravel())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.list_(pa.float64()))], ["place", "quality", "features"])


def train_field(docs: DataFrame, labels: DataFrame) -> Field | None:
    """A field from documents of known quality, whose lines count as all content or all boilerplate.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). None if only one kind of label is there.
    """
    place = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = known.orderBy(place, "doc_id").limit(TRAINED_ON)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most TRAINED_ON small rows
    sample = texts.select(F.shiftrightunsigned(place, 1).alias("place"), "quality", "text").mapInArrow(_labelled_lines, "place long, quality int, features array<double>")
    rows = sorted(sample.orderBy("place", "features").limit(TRAINED_ON).collect())
    features = [np.array(r.features).reshape(-1, len(FEATURES)) for r in rows]
    content = np.repeat([r.quality for r in rows], [len(f) for f in features])
    return fit_field(np.concatenate(features), content) if len(set(content)) == 2 else None


def judge_lines(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts of every text, its share of content, and whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of characters
    between blanks, lines end at ``\\n``, and lines without a word don't count. Returns a row per input
    row: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in runs of
    eight that the text has twice), ``base_failed`` (under 20 words, or over 30% of them repeated),
    ``n_lines``, ``content_lines``, ``content_share`` (of characters in words) and ``kept``: not failed,
    and a content share of at least ``least``.

    Null and empty texts have no words and aren't kept. Repeated rows are judged each by itself. If
    ``labels`` don't hold both good and bad documents, all lines are content.
    """
    field = train_field(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = measure_lines(part.column(1))
                n, repeated = lines.counts["n_words"], lines.counts["n_repeat_words"]
                failed = (n < 20) | (100 * repeated > 30 * n)
                ends = list(zip(lines.offsets[:-1], lines.offsets[1:], strict=True))
                content = np.array([x for a, b in ends for x in (field.labels(lines.features[a:b]) if field else [1] * (b - a))], bool)
                by_text = lambda values: np.diff(np.append(0, np.cumsum(values))[lines.offsets])
                share = by_text(lines.chars * content) / np.maximum(by_text(lines.chars), 1)
                columns = [*(lines.counts[c] for c in COUNTS), failed, np.diff(lines.offsets), by_text(content), share, ~failed & (share >= least)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "n_lines", "content_lines", "content_share", "kept"])

    kind = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select("doc_id", "text").mapInArrow(judge, f"{kind}, base_failed boolean, n_lines long, content_lines long, content_share double, kept boolean")
