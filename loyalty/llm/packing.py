"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most the sequence length, and only longer
documents are cut.  What the packing needs to know of the corpus is how many
pieces there are of each length, a table bounded by the sequence length.  From
it a plan is made in two steps:

1. Patterns of a few pieces that fill a sequence are enumerated over rounded
   lengths, and non-negative least squares fits how often each is used.  The
   counts are rounded down to what the pieces allow.
2. The pieces left over, and the shortest ones, are packed longest first, each
   into the fullest sequence it still fits.

The plan says which run of equally long pieces goes to which sequences, so
every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalty.llm.words import encoded, slices
from loyalty.session import reliable_checkpoint, stored

#: Steps into which a sequence is divided to enumerate patterns.
STEPS = 128

#: Words whose ids a Python worker remembers, and bytes of all these words.
REMEMBERED, REMEMBERED_BYTES = 1_000_000, 32 << 20

#: A word that stands between others when many are encoded in one call.
BETWEEN = "\x01"

#: Letters, then marks that never join with them.
_MARKED = regex.compile(r"(\p{L}+)([^\p{L}\p{M}\p{N}\s']*)")

#: Pieces of one length that are numbered in one group.
GROUP = 100_000


class Encoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    Words of a tokenizer that drops white space are encoded once and remembered.
    If it also keeps letters and marks apart and its tokens show where letters end,
    a word is put together from its letters and the marks after them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.between = self._ids(BETWEEN)
        self.by_word = len(self.between) == 1 and self._ids("a\n b") == self._ids("a") + self._ids("b") != self._ids("ab")
        self.words: dict[bytes, bytes] = {}
        self.held = 0
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.by_part = (
            bool(suffix)
            and self._ids("a.") == self._ids("a") + self._ids(".")
            and not any(_MARKED.fullmatch(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        )
        if self.by_part:
            self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _remember_any(self, words: Iterable[bytes]) -> None:
        mark = BETWEEN.encode()
        odd = [w for w in words if mark in w]
        self.words.update(zip(odd, self._encode(odd)))
        plain = [w for w in words if mark not in w]
        for start in range(0, len(plain), 1000):
            part = plain[start : start + 1000]
            ids = np.frombuffer(self._encode([f" {BETWEEN} ".encode().join(part)])[0], dtype="<u4")
            ends = [*np.flatnonzero(ids == self.between[0]).tolist(), len(ids)]
            begins = [0, *(e + 1 for e in ends[:-1])]
            self.words.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, begins, ends, strict=True))

    def _remember_letters(self, words: list[bytes]) -> None:
        for start in range(0, len(words), 1000):
            part = words[start : start + 1000]
            found = self._encode([b" ".join(part)])[0]
            ends = (4 * np.flatnonzero(self.last[np.frombuffer(found, dtype="<u4")]) + 4).tolist()
            if len(ends) == len(part):
                self.words.update((w, found[a:b]) for w, a, b in zip(part, [0, *ends], ends))
            else:  # the tokenizer's normal form of some word is not all letters
                self._remember_any(part)

    def _remember(self, words: set[bytes]) -> None:
        if not self.by_part:
            self._remember_any(words)
            return
        other, letters, marked = set(), set(), []
        for word in words:
            found = _MARKED.fullmatch(word.decode())
            if not found:
                other.add(word)
            elif not found[2]:
                letters.add(word)
            else:
                stem, marks = found[1].encode(), found[2].encode()
                marked.append((word, stem, marks))
                if stem not in self.words:
                    letters.add(stem)
                if marks not in self.words:
                    other.add(marks)
        self._remember_any(other)
        self._remember_letters(list(letters))
        self.words.update((word, self.words[stem] + self.words[marks]) for word, stem, marks in marked)

    def __call__(self, texts: list[bytes]) -> Iterator[bytes]:
        if not self.by_word:
            yield from self._encode(texts)
            return
        for start in range(0, len(texts), 100):
            split = [text.split() for text in texts[start : start + 100]]
            found = [list(map(self.words.get, words)) for words in split]
            new = {w for words, ids in zip(split, found) for w, i in zip(words, ids) if i is None}
            size = sum(map(len, new))
            self.held += size
            if len(self.words) + len(new) > REMEMBERED or self.held > REMEMBERED_BYTES:
                self.words, self.held = {}, size
            self._remember(new)
            for words, ids in zip(split, found):
                yield b"".join([self.words[w] if i is None else i for w, i in zip(words, ids)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept while a Python worker lives."""
    return Encoder(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, limit: int = 4096, end_id: int = 1, keep: Sequence[str] = (), tokens: bool = False
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of all pieces of all documents.

    A document's ids end with ``end_id``.  The tokenizer file must be readable
    on every executor.  The columns of ``docs`` named in ``keep`` follow, and with
    ``tokens`` the ids themselves.
    """
    own = ["doc_id", *keep]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches):
            rows, piece, start, length, check, parts = [], [], [], [], [], []
            for row, ids in enumerate(encode(list(encoded(batch)))):
                ids += end
                for i in range(0, len(ids), 4 * limit):
                    part = ids[i : i + 4 * limit]
                    rows.append(row)
                    piece.append(i // (4 * limit))
                    start.append(i // 4)
                    length.append(len(part) // 4)
                    check.append(zlib.crc32(part))
                    if tokens:
                        parts.append(part)
            found = {
                **{c: batch.column(c).take(pa.array(rows, pa.int64())) for c in own},
                "piece": pa.array(piece, pa.int32()),
                **{c: pa.array(x, pa.int64()) for c, x in (("start", start), ("length", length), ("ids_crc32", check))},
            }
            if tokens:
                ends = pa.array(np.cumsum([0, *length]), pa.int32())
                found["tokens"] = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))
            yield pa.RecordBatch.from_pydict(found)

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in own)
    schema = f"{kinds}, piece int, start long, length long, ids_crc32 long" + ", tokens array<int>" * tokens
    return docs.select(*own, "text").mapInArrow(task, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squared error of ``a @ x - b``, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(5 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            over = used & (trial <= 0)
            if not over.any():
                break
            x += (x[over] / np.maximum(x[over] - trial[over], 1e-300)).min() * (trial - x)
            used &= x > 1e-10
            x[~used] = 0
        x = trial
    return x


@lru_cache(maxsize=1)
def _patterns(steps: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All sets of one to three rounded lengths that fill a sequence, also as columns."""
    found = [(steps,)] + [(a, steps - a) for a in range((steps + 1) // 2, steps)]
    found += [
        (a, b, steps - a - b)
        for a in range(1, steps)
        for b in range(1, a + 1)
        if 0 < steps - a - b <= b
    ]
    columns = np.zeros((steps + 1, len(found)))
    for i, pattern in enumerate(found):
        np.add.at(columns[:, i], list(pattern), 1)
    return found, columns


def pack_lengths(counts: dict[int, int], limit: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for ``counts`` of pieces by length.

    Each entry says how many sequences are alike and which (length, number of
    pieces) they hold, in order.
    """
    left = np.zeros(limit + 1, dtype=np.int64)
    for size, count in counts.items():
        left[size] += count
    unit = -(-limit // STEPS)
    steps = limit // unit
    rounded = -(-np.arange(limit + 1) // unit)
    stock = np.bincount(rounded, weights=left, minlength=steps + 2)[: steps + 1]
    stock[:3] = 0  # the shortest pieces fill gaps later
    patterns, columns = _patterns(steps)
    uses = non_negative_least_squares(columns, stock)
    open_: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)

    def put(alike: int, held: list[tuple[int, int]], space: int) -> None:
        open_[space].append((alike, held))

    for i in np.argsort(-uses, kind="stable"):
        need = np.bincount(patterns[i], minlength=steps + 1)
        wanted = int(min(np.ceil(uses[i] - 1e-6), *(stock[b] // need[b] for b in set(patterns[i]))))
        while wanted > 0:
            # The longest pieces of each rounded length go first, in runs of equal length.
            chosen: list[tuple[int, int]] = []
            for b in sorted(set(patterns[i]), reverse=True):
                low = (b - 1) * unit + 1
                sizes = np.flatnonzero(left[low : min(b * unit, limit) + 1]) + low
                missing = int(need[b])
                for size in sizes[::-1]:
                    take = min(missing, int(left[size]))
                    chosen.append((int(size), take))
                    missing -= take
                    if not missing:
                        break
            alike = min(wanted, *(int(left[size]) // n for size, n in chosen))
            for size, n in chosen:
                left[size] -= alike * n
            for b in set(patterns[i]):
                stock[b] -= alike * need[b]
            put(alike, chosen, limit - sum(size * n for size, n in chosen))
            wanted -= alike
    spaces = np.zeros(limit + 1, dtype=bool)
    spaces[list(open_)] = True
    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            fits = int(spaces[size:].argmax()) + size
            if not spaces[fits]:
                fits = limit
                open_[limit].append((-(-count // (limit // size)), []))
            alike, held = open_[fits].pop()
            each = min(fits // size, -(-count // alike))
            now = min(alike, count // each)
            if now < alike:
                open_[fits].append((alike - now, held))
            spaces[fits] = bool(open_[fits])
            put(now, [*held, (size, each)], fits - each * size)
            spaces[fits - each * size] = True
            count -= now * each
    return [group for groups in open_.values() for group in groups if group[1]]


def _plan(groups: list[tuple[int, list[tuple[int, int]]]]) -> pa.Table:
    """Where the pieces of each length go, by rank among them."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for alike, held in groups:
        offset = 0
        for size, n in held:
            rows.append((size, used[size], used[size] + alike * n, sequence, alike, offset))
            used[size] += alike * n
            offset += size * n
        sequence += alike
    names = ["length", "_first", "_end", "_sequence", "_alike", "_offset"]
    return pa.table({k: pa.array(v, pa.int64()) for k, v in zip(names, zip(*rows) if rows else [[]] * 6)})


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``limit`` tokens.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``; a sequence is filled from 0 without gaps.  A null or empty text
    still has its end token.  Repeated rows are packed as often as they come.
    """
    return _placed(reliable_checkpoint(token_pieces(docs, tokenizer, limit, end_id)), limit)


def pack_in_order(
    docs: DataFrame, tokenizer: str, position: str, limit: int = 4096, end_id: int = 1, phases: int = 16
) -> DataFrame:
    """Sequences with their token ids, in the order that ``position`` gives the documents.

    ``position`` numbers the rows of ``docs`` from 0 on.  They are cut into ``phases`` of
    equally many documents, which are packed one after the other, so that ``sequence_id``
    grows from phase to phase; inside a phase only the fit decides.

    Returns the columns of :func:`pack_documents`, ``document`` (the row's position, which
    tells copies of a document apart) and ``tokens``.
    """
    n = max(docs.count(), 1)
    numbered = docs.select(
        "doc_id", "text", F.col(position).cast("long").alias("document"),
        F.floor(F.col(position) * phases / n).cast("int").alias("phase"),
    )
    pieces = stored(token_pieces(numbered, tokenizer, limit, end_id, ["document", "phase"], tokens=True))
    # Only the narrow columns take part in finding a place; the ids are moved once.
    places = _placed(pieces.drop("tokens"), limit, ["phase"], ["document"])
    return places.join(pieces.select("document", "piece", "tokens"), ["document", "piece"])


def _placed(pieces: DataFrame, limit: int, apart: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Those that differ in the column ``apart`` share no sequence.  ``more`` names further
    columns that tell pieces apart and are returned.
    """
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for *phase, length, count in pieces.groupBy(*apart, "length").count().collect():
        counts[phase[0] if phase else 0][length] = count
    plans, sequences = [_plan([])], 0
    for phase in sorted(counts):
        groups = pack_lengths(counts[phase], limit)
        plan = _plan(groups)
        plan = plan.set_column(3, "_sequence", pa.array(plan["_sequence"].to_numpy() + sequences, pa.int64()))
        plans.append(plan.append_column("_phase", pa.array([phase] * len(plan), pa.int64())))
        sequences += sum(alike for alike, _ in groups)
    # At most a few rows for each length and phase: bounded by the sequence length.
    plan = pieces.sparkSession.createDataFrame(pa.concat_tables(plans, promote_options="default"))
    splits = sum(sum(c.values()) for c in counts.values()) // GROUP + 1
    dealt = pieces.withColumn("_split", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(splits)))
    inside = Window.partitionBy(*apart, "length", "_split").orderBy("doc_id", "piece", "start", "ids_crc32", *more)
    before = Window.partitionBy(*apart, "length").orderBy("_split")
    starts = dealt.groupBy(*apart, "length", "_split").count().select(
        *apart, "length", "_split", (F.sum("count").over(before) - F.col("count")).alias("_start")
    )
    ranked = dealt.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, [*apart, "length", "_split"])
    rank = F.col("_start") + F.col("_rank")
    at = rank - F.col("_first")
    planned = (F.col("_length") == F.col("length")) & (rank >= F.col("_first")) & (rank < F.col("_end"))
    for column in apart:
        planned &= F.col(column) == F.col("_phase")
    return (
        ranked.withColumnRenamed("length", "_length")
        .join(F.broadcast(plan), planned)
        .select(
            *more,
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("_sequence") + at % F.col("_alike")).alias("sequence_id"),
            (F.col("_offset") + F.floor(at / F.col("_alike")) * F.col("length")).alias("offset"),
        )
    )
