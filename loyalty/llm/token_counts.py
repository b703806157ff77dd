"""Exact token counts of every prefix of a text under byte-pair encoding.

The last token of a prefix decides the rest: a token can end a prefix only if
it may follow the last token of the prefix before it, and exactly one token
does.  Dynamic programming over prefix ends therefore gives the number of
tokens of every prefix in one pass.  :func:`prefix_counts` delivers these numbers
to be stored; questions about budgets and truncation are then answered from them
with column functions, without the tokenizer.

The tokenizer splits a text into parts before merging, so counts add up over
parts and those of frequent parts are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalty.llm.words import encoded, slices

#: Parts, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 1_000_000

#: Characters of all remembered words, and of the longest part that is remembered.
REMEMBERED_TEXT, LONGEST_PART = 32 << 20, 64

#: Text whose prefix counts are worked out at once.
COUNTED_BYTES = 4 << 20

#: The tokenizer's character for a space byte.
SPACE = "\u0120"

#: White space around a space, where a text can't be cut at the space alone.
_RUN = re.compile(r"\s \s|  |^ ")

#: Endings that the splitting pattern takes off a word as a part of their own.
_ENDINGS = ("'ll", "'re", "'ve")


class PrefixCounter:
    """Token counts of prefixes for a byte-level pair encoding stored as JSON."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel":
            raise ValueError(f"not a plain byte-level pair encoding: {path}")
        self.special = [t["content"] for t in spec["added_tokens"]]
        if split.get("add_prefix_space") or any(
            t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized")
        ):
            raise ValueError(f"added spaces and stripping special tokens are not supported: {path}")
        self.vocabulary = spec["model"]["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.follows: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, int] = {}
        self.words: dict[str, int] = {}
        self.held = 0

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether the two tokens stay apart when their text is encoded together."""
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        found = [t.value for t in self.tokenizer.model.tokenize(before + token)]
        known = self.follows[before, token] = found == ([before, token] if before else [token])
        return known

    def part_counts(self, part: str) -> list[int]:
        """Tokens of each prefix of one part, given as the tokenizer's byte characters."""
        vocabulary, follows, longest = self.vocabulary, self.follows, self.longest
        last, counts = [""], [0]
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - longest), end):
                token = part[start:end]
                if token in vocabulary:
                    pair = (last[start], token)
                    if follows[pair] if pair in follows else self._may_follow(*pair):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:
                raise ValueError(f"no token ends {part[:end]!r}")
        return counts

    def _count_part(self, part: str) -> int:
        if len(part) > LONGEST_PART:
            return self.part_counts(part)[-1]
        known = self.parts.get(part)
        if known is None:
            if len(self.parts) > REMEMBERED:
                self.parts.clear()
            known = self.parts[part] = self.part_counts(part)[-1]
        return known

    def _count_parts(self, text: str) -> int:
        return sum(self._count_part(part) for part, _ in self._split(text))

    def _remember(self, words: set[str]) -> None:
        """Count the tokens of words that follow a space."""
        tidy = [w for w in words if w and w == w.strip()]
        counts: list[int] = []
        for part, _ in self._split("".join(" " + w for w in tidy)):
            if part[0] == SPACE:
                counts.append(0)
            counts[-1] += self._count_part(part)
        self.words.update(zip(tidy, counts, strict=True))
        self.words.update((w, self._count_parts(" " + w)) for w in words.difference(tidy))

    def _count_plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if _RUN.search(text):
            return self._count_parts(text)
        first, *words = text.split(" ")
        new = {w for w in words if w not in self.words}
        self.held += sum(map(len, new))
        if len(self.words) + len(new) > REMEMBERED or self.held > REMEMBERED_TEXT:
            self.words, new = {}, set(words)
            self.held = sum(map(len, new))
        self._remember(new)
        return self._count_parts(first) + sum(map(self.words.__getitem__, words))

    def count(self, text: str) -> int:
        """Tokens of the whole text; each special token in it counts as one."""
        plain = self.cut.split(text)
        return sum(map(self._count_plain, plain)) + len(plain) - 1

    def _plain_prefixes(self, text: str) -> np.ndarray:
        """Tokens of every prefix, by number of characters, of a text without special tokens."""
        counts, total, space = np.zeros(len(text) + 1, dtype=np.int64), 0, None
        for part, (start, end) in self._split(text):
            ends = np.cumsum([0] + [len(c.encode()) for c in text[start:end]])
            each = np.array(self.part_counts(part))[ends]
            if text[start:end] in _ENDINGS:
                each[2] = each[1] + self.part_counts(part[1])[-1]
            counts[start : end + 1] = total + each
            total += int(each[-1])
        for run in re.finditer(r"\s+", text):
            # A prefix that ends in white space has the whole run as its last part.
            space, before = run.group(), counts[run.start()]
            mapped = "".join(p for p, _ in self._split(space))
            ends = np.cumsum([len(c.encode()) for c in space])
            last = counts[run.end()]
            counts[run.start() + 1 : run.end() + 1] = before + np.array(self.part_counts(mapped))[ends]
            if run.end() == len(text):
                assert counts[-1] == last
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of the text."""
        found, total, start = [np.zeros(1, dtype=np.int64)], 0, 0
        for special in self.cut.finditer(text):
            # Until it is complete, a special token is ordinary text.
            counts = self._plain_prefixes(text[start : special.end() - 1])
            total_here = total + counts[special.start() - start] + 1
            found += [total + counts[1:], np.array([total_here])]
            total, start = int(total_here), special.end()
        return np.concatenate([*found, total + self._plain_prefixes(text[start:])[1:]])

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefixes(text) <= budget)[-1])


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, kept while a Python worker lives."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Null counts as an empty text, which has no tokens.  The tokenizer file must
    be readable on every executor.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in slices(batches):
            texts = list(encoded(batch))
            counts = np.array([tokens.count(t.decode()) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(counts),
                    pa.array(counts > limit),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, text, prefix_tokens`` of every row of ``docs``, to be stored.

    Element ``n`` of ``prefix_tokens`` (from 0) is the number of tokens of the first
    ``n`` characters, so the last one counts the whole text.  Null and empty texts
    have one element, 0.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in slices(batches, limit=COUNTED_BYTES):
            counts = [tokens.prefixes(t or "").astype(np.int32) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, counts)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(counts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), lists], names=["doc_id", "text", "prefix_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, text string, prefix_tokens array<int>")


def characters_within(budget: int | Column, counts: str = "prefix_tokens") -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens, from stored counts.

    The budget may differ from row to row.  Longer prefixes can have fewer tokens, so
    the last fitting one is taken.  Null if the budget is null or below zero.
    """

    def from_end(most: Column) -> Column:
        return F.array_position(F.transform(F.reverse(counts), lambda n: n <= most), F.lit(True))

    # An array of one element, so that the budget is worked out once and not for every prefix.
    budgets = F.array(F.lit(budget) if isinstance(budget, int) else budget)
    return F.size(counts) - F.nullif(F.transform(budgets, from_end)[0], F.lit(0))


def truncate_texts(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """``docs`` with every ``text`` cut to its longest prefix of at most ``budget`` tokens."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in slices(batches):
            texts = [
                None if t is None else t if tokens.count(t) <= budget else t[: tokens.longest_prefix(t, budget)]
                for t in batch.column("text").to_pylist()
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(task, docs.schema)
