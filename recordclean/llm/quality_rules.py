"""Quality rules as a short-circuit cascade, ordered by what a sample shows.

Each rule rejects texts from a few measures. On a sample, every rule is timed and its
rejections are counted; rules then run in falling order of rejections per second, and a
text that one rule rejects is not measured for the next. The order changes the time a run
takes, never its verdicts: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.llm.text_arrays import Texts, Words, find_words, mix, range_hashes, slices, text_bytes

SAMPLE_ROWS = 2000

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC0)


@dataclass
class Measures:
    """Measures of a slice of texts, each taken when first asked for."""

    texts: Texts
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = MEASURES[name](self)
        return self.known[name]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text a flag per byte marks."""
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[self.texts.offsets])

    @property
    def words(self) -> Words:
        if "words" not in self.known:
            self.known["words"] = find_words(self.texts)
        return self.known["words"]

    def per_word(self, flags: np.ndarray) -> np.ndarray:
        """How many words of each text a flag per word marks."""
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[self.words.first])

    def owner(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self.texts)), self.words.counts())


def _word_chars(m: Measures) -> np.ndarray:
    starts = (m.texts.data & 0xC0) != 0x80
    blank = np.isin(m.texts.data, [0x20, *range(0x09, 0x0E)])
    return m.per_text(starts & ~blank)


def _dup_lines(m: Measures) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the text."""
    texts, words = m.texts, m.words
    full = np.flatnonzero(np.diff(texts.offsets) > 0)
    feeds = np.flatnonzero(texts.data == 0x0A)
    start = np.unique(np.concatenate([texts.offsets[full], feeds + 1]))
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - (texts.data[end - 1] == 0x0A) if len(start) else end
    held = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[held], end[held]
    owner = np.searchsorted(texts.offsets, start, side="right") - 1
    keys = range_hashes(texts, start, end) ^ mix(owner.astype(np.uint64))
    distinct = np.unique(keys, return_index=True)[1]
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[distinct], minlength=len(texts))


def _repeat_words(m: Measures) -> np.ndarray:
    """Words inside a three-word window that the text holds at least twice."""
    words = m.words
    n = len(words.start)
    if n < 3:
        return np.zeros(len(m.texts), np.int64)
    one, owner = range_hashes(m.texts, words.start, words.end), m.owner()
    whole = np.flatnonzero(owner[:-2] == owner[2:])
    a, b, c = one[whole], one[whole + 1], one[whole + 2]
    keys = mix(a + mix(b + mix(c + mix(owner[whole].astype(np.uint64)))))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys) + 1, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    inside = np.zeros(n, bool)
    repeated = whole[again[:-1]]
    for k in range(3):
        inside[repeated + k] = True
    return m.per_word(inside)


def _upper_words(m: Measures) -> np.ndarray:
    """Words of two letters or more whose ASCII letters are all capitals."""
    total = np.concatenate([[0], np.cumsum(_LETTER[m.texts.data])])
    upper = np.concatenate([[0], np.cumsum(_UPPER[m.texts.data])])
    letters = total[m.words.end] - total[m.words.start]
    return m.per_word((letters > 1) & (2 * (upper[m.words.end] - upper[m.words.start]) > letters))


def _letter_words(m: Measures) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(_LETTER[m.texts.data])])
    return m.per_word(total[m.words.end] > total[m.words.start])


MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda m: m.words.counts(),
    "word_chars": _word_chars,
    "n_symbols": lambda m: m.per_text(_SYMBOL[m.texts.data]),
    "n_lines": lambda m: m.per_text(m.texts.data == 0x0A) + 1,
    "n_dup_lines": _dup_lines,
    "n_repeat_words": _repeat_words,
    "n_upper_words": _upper_words,
    "n_letter_words": _letter_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects`` is true; the test is free of side effects."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


#: Bounds on the usual signs of text that is no prose.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_upper_words"] > 50 * m["n_words"]),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 60 * m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("same_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
)


def _profile(rules: Sequence[Rule]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = text_bytes(part.column("text"))
                for i, rule in enumerate(rules):
                    began = time.thread_time()
                    rejected = int(rule.rejects(Measures(texts)).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [i], "seconds": [time.thread_time() - began], "rejected": [rejected]})

    return measure


def order_by_yield(docs: DataFrame, rules: Sequence[Rule] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules in falling order of rejections per second on a sample of at most ``rows`` texts."""
    sample = docs.select(F.col("text").cast("string").alias("text")).sample(0.1, seed=1).limit(rows)
    found = sample.mapInArrow(_profile(rules), "rule long, seconds double, rejected long")
    cost = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in found.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -cost.get(i, 0))]


def first_rejection(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Per text the number of the first rule that rejects it, or -1; later rules don't see it."""
    verdict = np.full(len(texts), -1)
    left = np.arange(len(texts))
    measures = Measures(text_bytes(texts))
    for i, rule in enumerate(rules):
        if not len(left):
            break
        rejected = rule.rejects(measures)
        if rejected.any():
            verdict[left[rejected]] = i
            left = left[~rejected]
            measures = Measures(text_bytes(texts.take(pa.array(left))))
    return verdict


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All rows and columns of ``docs`` whose ``text`` no rule rejects.

    A null text is an empty one.
    """
    ordered, schema = order_by_yield(docs, rules), docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(first_rejection(part.column("text"), ordered) < 0))

    return docs.mapInArrow(keep, schema)


REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: the reported measures, ``base_failed``, ``kept`` and the rejecting rule.

    ``base_failed`` marks texts with under 50 words, or with over half of their words in
    repeated three-word windows. ``kept`` is the verdict of the cascade, which holds these
    two rules as well. Null and empty texts have no words, so they fail. Only ``doc_id`` and
    ``text`` are read; a null or repeated ``doc_id`` is returned as it is.
    """
    ordered = order_by_yield(docs, rules)

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(r.name for r in ordered), None], object)
        for batch in batches:
            for part in slices(batch):
                measures = Measures(text_bytes(part.column("text")))
                base = (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])
                verdict = first_rejection(part.column("text"), ordered)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(measures[n], pa.int64()) for n in REPORTED), pa.array(base), pa.array(~base & (verdict < 0)), pa.array(names[verdict], pa.string())],
                    names=["doc_id", *REPORTED, "base_failed", "kept", "rejected_by"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(verdicts, "doc_id long, " + ", ".join(f"{n} long" for n in REPORTED) + ", base_failed boolean, kept boolean, rejected_by string")
