"""Personal data in texts: exact patterns for its regular forms, and a conditional random field for the others.

E-mail addresses, IP addresses, payment cards and international phone numbers in their usual forms are found by patterns.
A linear-chain conditional random field over the shapes of words finds what patterns miss, such as phone
numbers without a country code, cards written next to each other, addresses without a domain, and access keys. It is
trained on a small labelled table when the job starts, and reads every stretch of text around words with a digit or
an ``@``; no labelled value lacks both. Viterbi decoding runs over many stretches at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.personal_examples import EXAMPLES
from storeline.llm.words import TextBlock, chunks

#: The order of kinds among spans with the same start.
KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ["", *(f"{place}{kind}" for kind in KINDS for place in "BI")]
SPANS = "array<struct<kind: string, start: bigint, end: bigint, pattern: boolean>>"
FEATURE_BITS = 13
#: Words read on each side of a word with a digit or an @.
AROUND = 2
_MARK = np.isin(np.arange(256), np.frombuffer(b"0123456789@", np.uint8))

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, pattern) of every row of ``docs``, by start and then by kind.

    Places count characters from 0, the end not included; ``pattern`` tells spans found by a pattern from those that the
    model adds, which never overlap them. NULL and empty texts have none. Repeated rows are treated alike.
    """
    model = ShapeModel().fit(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            found = [[] for _ in range(block.count)]
            texts = {int(i): block.text(i).decode("utf-8", "replace") for i in np.flatnonzero(block.per_text(_MARK[block.bytes]))}
            for i, text in texts.items():
                found[i] = [(*span, True) for span in patterns(text)]
            for i, kind, start, end in model.spans(block, texts):
                if all(end <= a or b <= start for _, a, b, _ in found[i]):
                    found[i].append((kind, start, end, False))
            ordered = [[dict(zip(("kind", "start", "end", "pattern"), x)) for x in sorted(own, key=_place)] for own in found]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ordered, _SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, f"doc_id bigint, spans {SPANS}")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: spans found by patterns, counted by kind and as a digest, how many the model adds, and all spans as text."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    exact = F.filter("spans", lambda x: x["pattern"])
    counts = [F.size(F.filter(exact, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:4]]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(exact)).cast("bigint").alias("n_added"))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))


def _place(span: tuple) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


# ---------------------------------------------------------------- patterns

def patterns(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of usual e-mail addresses, IP addresses, cards and international phone numbers.

    Each kind is searched for by itself. A match that breaks its kind's rule is passed over as a whole.
    """
    done = 0
    for match in _DOMAIN.finditer(text):  # every address has one @, so it is searched for from there
        start = match.start()
        while start > done and not _LOCAL_END.match(text[start - 1]):
            start -= 1
        if start < match.start():
            done = match.end()
            yield "email", start, done
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in match.group().split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if is_card(match.group()):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= sum(x.isdigit() for x in match.group()) <= 15:
            yield "phone", *match.span()


def is_card(number: str) -> bool:
    """Whether a text has 12 to 19 digits whose last one is the right check digit."""
    digits = [ord(x) - 48 for x in number if "0" <= x <= "9"][::-1]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])) % 10 == 0


# ---------------------------------------------------------------- model

@lru_cache(1 << 16)
def shape_features(word: str) -> tuple[str, ...]:
    """What a word looks like: its shape with long runs shortened, the signs it has, its length, and whether it could be a card."""
    core = word.strip("\"'.,;:!?#*$%&()[]{}<>=")
    kinds = "".join("0" if x.isdigit() else "A" if x.isupper() else "a" if x.isalpha() else x for x in core[:64])
    shape = re.sub(r"(.)\1{4,}", r"\1\1\1\1+", kinds)
    digits = sum(x.isdigit() for x in core)
    size = len(core).bit_length()
    hexes = len(core) >= 16 and bool(re.fullmatch(r"[0-9A-Fa-f]+", core)) and digits < len(core)
    return (f"shape {shape}" if len(shape) < 24 else "long shape", f"signs {''.join(sorted(set(kinds)))}", f"size {size} {min(digits, 20)}",
            f"card {len(core) > 11 and is_card(core)} {digits == len(core)}", f"hex {hexes}", f"first {word[:1] if not word[:1].isalnum() else ''}")


def word_features(words: Sequence[str], at: int) -> list[int]:
    """Hashed features of a word of a stretch: its own shape, and its neighbours' words or shapes."""
    def near(i: int) -> str:
        if not 0 <= i < len(words):
            return "none"
        word = words[i].lower()
        return re.sub(r"[0-9]", "0", word)[:12]

    own = shape_features(words[at])
    names = [*own, f"-1 {near(at - 1)}", f"+1 {near(at + 1)}", f"-2 {near(at - 2)}", f"{own[3]} {own[1]}", "any"]
    return [crc32(x.encode()) >> (32 - FEATURE_BITS) for x in names]


class ShapeModel:
    """P(labels | words) of a stretch, up to a factor: exp(sum of its words' feature weights and of its label pairs' weights)."""

    def __init__(self):
        self.weights = np.zeros((1 << FEATURE_BITS, len(LABELS)))
        self.pairs = np.zeros((len(LABELS), len(LABELS)))
        # a value goes on only after its own beginning, or after more of itself
        self.barred = np.array([[b[:1] == "I" and a[1:] != b[1:] for b in LABELS] for a in LABELS])
        self.barred_first = np.array([b[:1] == "I" for b in LABELS])

    def _scores(self, stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word's labels, with stretches filled up to the longest, and the words that exist."""
        sizes = np.array([len(x) for x in stretches])
        exists = np.arange(sizes.max()) < sizes[:, None]
        scores = np.zeros((*exists.shape, len(LABELS)))
        scores[exists] = self.weights[np.concatenate(stretches)].sum(1)
        scores[:, 0, self.barred_first] = -1e9
        return scores, exists

    def fit(self, examples: str, steps: int = 200, rate: float = 0.3, prior: float = 0.02) -> ShapeModel:
        """Gradient ascent on the likelihood of marked lines, with a pull of all weights towards zero."""
        lines = [marked_words(line) for line in examples.strip().splitlines()]
        stretches = [np.array([word_features(words, i) for i in range(len(words))]) for words, _ in lines]
        _, exists = self._scores(stretches)
        truth = np.zeros((*exists.shape, len(LABELS)))
        truth[exists, np.concatenate([labels for _, labels in lines])] = 1
        used = np.concatenate(stretches)
        seen, seen_pairs = np.full(self.weights.shape, 1e-3), np.full(self.pairs.shape, 1e-3)
        both = exists[:, 1:, None, None]
        for _ in range(steps):
            scores, _ = self._scores(stretches)
            pairs = np.where(self.barred, -1e9, self.pairs)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, scores.shape[1]):
                ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + pairs, 1)
            for t in range(scores.shape[1] - 2, -1, -1):
                following = _log_sum(pairs + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
                behind[:, t] = np.where(exists[:, t + 1, None], following, 0)
            total = _log_sum(ahead[:, 0] + behind[:, 0], 1)[:, None, None]
            slope = np.where(exists[:, :, None], truth - np.exp(np.minimum(ahead + behind - total, 0)), 0)
            joint = np.exp(np.minimum(ahead[:, :-1, :, None] + pairs + (scores + behind)[:, 1:, None] - total[..., None], 0))
            step = np.zeros_like(self.weights)
            np.add.at(step, used, slope[exists][:, None])
            step -= prior * self.weights
            pair_step = (both * (truth[:, :-1, :, None] * truth[:, 1:, None] - joint)).sum((0, 1)) - prior * self.pairs
            seen += step ** 2
            seen_pairs += pair_step ** 2
            self.weights += rate * step / np.sqrt(seen)
            self.pairs += rate * pair_step / np.sqrt(seen_pairs)
        return self

    def decode(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each stretch."""
        scores, exists = self._scores(stretches)
        pairs = np.where(self.barred, -1e9, self.pairs)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + pairs
            back[:, t] = ways.argmax(1)
            # past its end, a stretch keeps the scores of its last word
            best = np.where(exists[:, t, None], ways.max(1) + scores[:, t], best)
            back[~exists[:, t], t] = np.arange(len(LABELS))
        labels = np.zeros(exists.shape, np.int64)
        labels[:, -1] = best.argmax(1)
        rows = np.arange(len(labels))
        for t in range(scores.shape[1] - 1, 0, -1):
            labels[:, t - 1] = back[rows, t, labels[:, t]]
        return [x[:len(y)] for x, y in zip(labels, stretches)]

    def spans(self, block: TextBlock, texts: dict[int, str]) -> Iterator[tuple[int, str, int, int]]:
        """(text, kind, start, end) of the values that the model finds in a block."""
        words = block.words()
        marks = np.concatenate([[0], np.cumsum(_MARK[block.bytes])])
        marked = np.flatnonzero(marks[words.starts + words.lengths] > marks[words.starts])
        if not len(marked):
            return
        text = np.searchsorted(words.bounds, marked, side="right") - 1
        low, high = np.maximum(marked - AROUND, words.bounds[text]), np.minimum(marked + AROUND + 1, words.bounds[text + 1])
        new = np.flatnonzero(np.concatenate([[True], (low[1:] > high[:-1]) | (text[1:] != text[:-1])]))
        low, high, text = low[new], high[np.append(new[1:], len(high)) - 1], text[new]
        chars = np.concatenate([[0], np.cumsum((block.bytes & 0xC0) != 0x80)])
        starts = chars[words.starts] - chars[block.ends[np.repeat(np.arange(block.count), np.diff(words.bounds))]]
        ends = starts + chars[words.starts + words.lengths] - chars[words.starts]
        order = np.argsort(high - low, kind="stable")
        for some in np.array_split(order, len(order) // 2048 + 1):
            own = [[texts[int(text[i])][starts[w]:ends[w]] for w in range(low[i], high[i])] for i in some]
            decoded = self.decode([np.array([word_features(x, at) for at in range(len(x))]) for x in own])
            for i, labels in zip(some, decoded):
                for kind, first, last in labelled_runs(labels):
                    found = trimmed(texts[int(text[i])], kind, int(starts[low[i] + first]), int(ends[low[i] + last]))
                    if found:
                        yield int(text[i]), kind, *found


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis))


def labelled_runs(labels: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """(kind, first word, last word) of each value among labels."""
    begins = [i for i, x in enumerate(labels) if LABELS[x][:1] == "B"]
    for first in begins:
        last = first
        while last + 1 < len(labels) and LABELS[labels[last + 1]][:1] == "I":
            last += 1
        yield LABELS[labels[first]][1:], first, last


def marked_words(line: str) -> tuple[list[str], list[int]]:
    """The words of a line with ``[kind|value]`` marks, and their labels."""
    words, labels = [], []
    kind, begun = "", False
    for word in re.sub(r"\[(\w+)\|([^\]]*)\]", lambda m: " ".join(
            f"\x01{m[1]}\x02{x}" if i == 0 else f"\x03{m[1]}\x02{x}" for i, x in enumerate(m[2].split())), line).split():
        mark = re.search(r"([\x01\x03])(\w+)\x02", word)
        words.append(re.sub(r"[\x01\x03]\w+\x02", "", word))
        labels.append(LABELS.index(("B" if mark[1] == "\x01" else "I") + mark[2]) if mark else 0)
    return words, labels


def trimmed(text: str, kind: str, start: int, end: int) -> tuple[int, int] | None:
    """The value without signs around it, or None if it breaks its kind's rule."""
    value = re.search(r"[\w(+](?:.*\w)?", text[start:end], re.DOTALL)
    if not value:
        return None
    start, end = start + value.start(), start + value.end()
    if kind == "secret" and "=" in text[start:end]:
        start += text[start:end].rindex("=") + 1
    value, digits = text[start:end], sum(x.isdigit() for x in text[start:end])
    good = {"card": is_card(value), "phone": 7 <= digits <= 15, "secret": len(value) >= 16, "email": "@" in value[1:-1],
            "ip": value.count(":") >= 2 and all(len(x) < 5 for x in re.split(r"[:.]", value))}
    return (start, end) if good[kind] else None
