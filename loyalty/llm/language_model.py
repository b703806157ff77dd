"""Log-probabilities of texts under a small neural language model.

The model predicts a *unit* from the two units before it.  Every word that occurs
often enough to learn from is a unit of its own, and so is the end of a text; all
other words share the unit of their ending, and inside it a word's probability
follows from its count.  So the probabilities of all words add up to one, for any
vocabulary.

The unit model is log-bilinear: each earlier unit contributes a vector, and their
sum is multiplied first with the vectors of classes of units, then with those of
the units in one class.  Frequent units are in small classes, so exact
probabilities stay cheap for many units.  Both steps are trained with
noise-contrastive estimation on all tokens: every task trains on its own share of
the texts, and the changes are averaged.

Word counts cover the whole training text.  The most frequent words are sent to
all tasks; occurrences of the others are joined with their counts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty.llm.words import encoded, hashes, slices
from loyalty.session import reliable_checkpoint

#: Occurrences from which on a word is a unit of its own, and units of all other words.
OFTEN, ENDINGS = 20, 64

#: Numbers in the vector of a unit; one more is its bias.
WIDTH = 24

#: Tokens that a task trains on at least, if there are as many, and steps of 4,096 tokens for small texts.
SHARD, STEPS, BATCH = 1_000_000, 250, 4096

#: Tokens that a task trains on at least for each unit, since it sends all units it changed in every round.
UNIT_TOKENS = 32

#: Classes of units, as a multiple of the square root of the number of units.
CLASSES = 0.5

#: Tokens that share drawn units, units drawn for them, and classes drawn for a batch.
LINE, NOISE, CLASS_NOISE = 16, 16, 64

#: Rows of vectors that are sent and averaged together.
BLOCK = 1024

#: Times that the changes of all tasks are averaged.
ROUNDS = 3

#: Words whose counts are sent to all tasks.
BROADCAST_WORDS = 1 << 18

#: Hash that stands for the end of a text; no word is empty.
END = int(hashes([b""]).view(np.int64)[0])


class Tokens:
    """Tokens of a slice of texts as numbers into the slice's own vocabulary."""

    def __init__(self, batch: pa.RecordBatch):
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        numbers[b""]  # the end of a text is number 0
        parts = []
        for text in encoded(batch):
            words = text.lower().split()
            words.append(b"")
            parts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
        self.sizes = np.array([p.size for p in parts])
        self.tokens = np.concatenate(parts)
        words = list(numbers)
        self.hashes = hashes(words).view(np.int64)
        self.endings = np.fromiter((zlib.crc32(w[-3:]) % ENDINGS for w in words), dtype=np.int32, count=len(words))

    def runs(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two units before every token, and its own; ends stand before a text."""
        own = units.of(self)[self.tokens]
        row = np.concatenate([[units.end, units.end], own])
        first, second = row[:-2].copy(), row[1:-1].copy()
        starts = np.cumsum(self.sizes) - self.sizes
        first[starts] = second[starts] = units.end
        first[(starts + 1)[self.sizes > 1]] = units.end
        return first, second, own


class Units:
    """Units numbered from the most frequent on, in classes of neighbouring numbers.

    ``words`` are sorted hashes with counts ``n``; ``ends`` and ``others`` count the
    ends of texts and the words of each ending that are no units.
    """

    def __init__(self, words: np.ndarray, n: np.ndarray, ends: int, others: np.ndarray):
        self.words = words
        times = np.concatenate([[ends], others, n]) + 1.0
        order = np.argsort(-times, kind="stable")
        self.numbers = np.empty(times.size, dtype=np.int64)
        self.numbers[order] = np.arange(times.size)
        self.end, self.endings = int(self.numbers[0]), self.numbers[1 : 1 + ENDINGS]
        self.size, self.share = times.size, times[order] / times.sum()
        # Classes hold about equal sums of square roots of shares.
        mass = np.cumsum(np.sqrt(self.share))
        drawn = np.floor(mass / mass[-1] * np.ceil(np.sqrt(times.size) * CLASSES))
        self.begins = np.flatnonzero(np.diff(drawn, prepend=-1))
        self.classes, self.ends = self.begins.size, np.append(self.begins[1:], times.size)
        self.group = np.repeat(np.arange(self.classes), self.ends - self.begins)
        self.class_share = np.add.reduceat(self.share, self.begins)

    def of(self, tokens: Tokens) -> np.ndarray:
        """The unit of every word in the vocabulary of ``tokens``."""
        found = self.endings[tokens.endings]
        if self.words.size:
            at = np.searchsorted(self.words, tokens.hashes) % self.words.size
            found = np.where(self.words[at] == tokens.hashes, self.numbers[1 + ENDINGS + at], found)
        found[0] = self.end
        return found

    def start(self, seed: int = 0) -> np.ndarray:
        """Vectors before training, which give every unit its share in any context.

        The rows are all units as the first and as the second one before, all units
        as the next one, and all classes.  The last column is the bias.
        """
        rows = np.random.default_rng(seed).normal(0, 0.1, (3 * self.size + self.classes, WIDTH + 1))
        rows[: self.size, -1], rows[self.size : 2 * self.size, -1] = 1, 0
        rows[2 * self.size :, :-1] = 0
        inside = self.share / self.class_share[self.group]
        rows[2 * self.size :, -1] = np.log(np.concatenate([inside, self.class_share]))
        return rows.astype(np.float32)

    def log_probabilities(self, rows: np.ndarray, first: np.ndarray, second: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Natural log-probability of every unit ``own`` after the two before it."""
        found = np.empty(own.size)
        out, classes = rows[2 * self.size : 3 * self.size], rows[3 * self.size :]

        def chosen(scores: np.ndarray, which: np.ndarray) -> np.ndarray:
            scores -= scores.max(axis=1)[:, None]
            own = scores[np.arange(which.size), which].astype(np.float64)
            return own - np.log(np.exp(scores, out=scores).sum(axis=1))

        # In order of classes, each class is one matrix product in nearly every part.
        order = np.argsort(self.group[own], kind="stable")
        for start in range(0, own.size, 1 << 12):
            at = order[start : start + (1 << 12)]
            context = rows.take(first[at], axis=0) + rows.take(self.size + second[at], axis=0)
            group = self.group[own[at]]
            log = chosen(context @ classes.T, group)
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for low, high in zip(cuts, cuts[1:]):
                begin, end = self.begins[group[low]], self.ends[group[low]]
                # A class of rare units may be large: few tokens at once.
                for part in range(low, high, 256):
                    upto = min(part + 256, high)
                    log[part:upto] += chosen(context[part:upto] @ out[begin:end].T, own[at[part:upto]] - begin)
            found[at] = log
        return found


def _slope(scores: np.ndarray) -> np.ndarray:
    """The logistic function of ``scores``, in their place."""
    np.clip(scores, -30, 30, out=scores)
    np.exp(np.negative(scores, out=scores), out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


class Trainer:
    """Noise-contrastive training of a copy of the vectors, with Adagrad steps for each row.

    Noise is drawn once for all tokens of a batch (classes), or for :data:`LINE` tokens
    whose units share a class (units), so that nearly all work is matrix products.
    """

    def __init__(self, units: Units, rows: np.ndarray, seed: int):
        self.units, self.rows, self.rng = units, rows.copy(), np.random.default_rng(seed)
        self.slopes = np.full(len(rows), 1e-6, dtype=np.float32)
        self.uses = np.zeros(len(rows), dtype=np.int64)
        self.upto = np.concatenate([[0], np.cumsum(units.share)])
        inside = units.share / units.class_share[units.group]
        # Logarithms of how often each unit and class is expected among the noise.
        self.inside, self.outside = (np.log(n * s).astype(np.float32) for n, s in ((NOISE, inside), (CLASS_NOISE, units.class_share)))

    def _move(self, at: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        order = np.argsort(at, kind="stable")
        at = at[order]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        rows, total = at[starts], np.add.reduceat(slopes.take(order, axis=0), starts, axis=0)
        self.slopes[rows] += np.einsum("ij,ij->i", total, total) / total.shape[1]
        self.rows[rows] -= total * (rate / np.sqrt(self.slopes[rows]))[:, None]
        self.uses[rows] += np.diff(starts, append=at.size)

    def _drawn(self, low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
        """``n`` units by their share from each range of units."""
        begin, end = self.upto[low][:, None], self.upto[high][:, None]
        found = np.searchsorted(self.upto, begin + self.rng.random((low.size, n)) * (end - begin), side="right") - 1
        return np.clip(found, low[:, None], high[:, None] - 1)

    def learn(self, first: np.ndarray, second: np.ndarray, own: np.ndarray, rate: float = 0.1) -> None:
        """One step on a batch: observed units are told from units drawn by their share."""
        u, width = self.units, self.rows.shape[1]
        order = np.argsort(own, kind="stable")
        first, second, own = first[order], second[order], own[order]
        group = u.group[own]
        context = self.rows.take(first, axis=0) + self.rows.take(u.size + second, axis=0)
        # Tokens of one class fill lines of a grid; zeros at the end of a line have no effect.
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(begins, append=own.size)
        lines = -(-sizes // LINE)
        place = np.arange(own.size) + np.repeat((np.cumsum(lines) - lines) * LINE - begins, sizes)
        grid = np.zeros((lines.sum() * LINE, width), dtype=np.float32)
        grid[place] = context
        grid = grid.reshape(-1, LINE, width)
        kind = np.repeat(group[begins], lines)
        drawn = self._drawn(u.begins[kind], u.ends[kind], NOISE)

        mine, other = self.rows.take(2 * u.size + own, axis=0), self.rows[2 * u.size + drawn]
        seen = _slope(np.einsum("ij,ij->i", context, mine) - self.inside[own]) - 1
        noise = _slope(grid @ other.transpose(0, 2, 1) - self.inside[drawn][:, None])
        back = (noise @ other).reshape(-1, width)[place] + seen[:, None] * mine
        moves = np.concatenate([seen[:, None] * context, (noise.transpose(0, 2, 1) @ grid).reshape(-1, width)])
        self._move(2 * u.size + np.concatenate([own, drawn.ravel()]), moves, rate)

        classes = u.group[self._drawn(np.array([0]), np.array([u.size]), CLASS_NOISE)[0]]
        mine, other = self.rows.take(3 * u.size + group, axis=0), self.rows[3 * u.size + classes]
        seen = _slope(np.einsum("ij,ij->i", context, mine) - self.outside[group]) - 1
        noise = _slope(context @ other.T - self.outside[classes])
        back += seen[:, None] * mine + noise @ other
        back[:, -1] = 0
        self._move(np.concatenate([first, u.size + second]), np.concatenate([back, back]), rate)
        moves = np.concatenate([seen[:, None] * context, noise.T @ context])
        self._move(3 * u.size + np.concatenate([group, classes]), moves, rate)


def _gather(docs: DataFrame, task, schema: str) -> DataFrame:
    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield task(Tokens(batch), batch)

    return docs.mapInArrow(over, schema)


def _count_words(tokens: Tokens, _) -> pa.RecordBatch:
    found = np.bincount(tokens.tokens, minlength=tokens.hashes.size)
    return pa.RecordBatch.from_arrays(
        [pa.array(tokens.hashes), pa.array(tokens.endings), pa.array(found)], names=["word", "ending", "n"]
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of all distinct tokens of ``docs``."""
    rows = _gather(docs.select("text"), _count_words, "word long, ending int, n long")
    return rows.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int = BROADCAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the words above a count that at most ``limit`` words reach."""
    step = F.floor(F.log2("n") * 8)
    sizes = {r["step"]: r["count"] for r in counts.groupBy(step.alias("step")).count().collect()}
    least, total = None, 0
    for value in sorted(sizes, reverse=True):
        total += sizes[value]
        if total > limit:
            break
        least = value
    if least is None:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    table = counts.where(step >= least).select("word", "n").toArrow()
    words, n = (table[c].to_numpy() for c in ("word", "n"))
    order = np.argsort(words)
    return words[order], n[order]


def train_units(docs: DataFrame, units: Units, tokens: int) -> np.ndarray:
    """Vectors of all units after training on every text of ``docs``, which has ``tokens`` tokens.

    Each task takes the vectors of the round before, learns from its own texts and
    returns the rows it changed; a row moves by the mean change, weighted by use.
    Texts are dealt to the rounds.  Small texts are read several times in one task.
    Changes travel as 16-bit numbers, many rows at once, since every task sends its
    whole vocabulary.
    """
    rows = units.start()
    shards = min(max(1, tokens // max(SHARD, UNIT_TOKENS * units.size)), docs.rdd.getNumPartitions())
    rounds = ROUNDS if shards > 1 else 1
    passes = max(1, -(-STEPS * BATCH // max(tokens, 1)))

    def mean(sent: pa.Table) -> pa.Table:
        total, uses = np.zeros((BLOCK, WIDTH + 1)), np.zeros(BLOCK)
        for at, n, change in zip(*(sent[c] for c in ("at", "n", "change"))):
            at, n = np.frombuffer(at.as_py(), "<i2"), np.frombuffer(n.as_py(), "<i4")
            total[at] += n[:, None] * np.frombuffer(change.as_py(), "<f2").reshape(-1, WIDTH + 1).astype(np.float64)
            uses[at] += n
        total = (total / np.maximum(uses, 1)[:, None]).astype("<f4")
        return pa.table({"block": sent["block"][:1], "change": pa.array([total.tobytes()], pa.binary())})

    for turn in range(rounds if tokens else 0):
        sent = docs.sparkSession.sparkContext.broadcast((units, rows))

        def task(batches: Iterable[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            units, rows = sent.value
            trainer = Trainer(units, rows, turn)
            for batch in slices(batches):
                runs = Tokens(batch).runs(units)
                for _ in range(passes):
                    order = trainer.rng.permutation(runs[0].size)
                    for start in range(0, order.size, BATCH):
                        trainer.learn(*(r[order[start : start + BATCH]] for r in runs))
            used = np.flatnonzero(trainer.uses)
            change = (trainer.rows[used] - rows[used]).astype("<f2")
            for at in np.split(np.arange(used.size), np.flatnonzero(np.diff(used // BLOCK)) + 1):
                if at.size:
                    packed = (used[at] % BLOCK).astype("<i2"), trainer.uses[used[at]].astype("<i4"), change[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([used[at[0]] // BLOCK]), *(pa.array([c.tobytes()], pa.binary()) for c in packed)],
                        names=["block", "at", "n", "change"],
                    )

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text").coalesce(shards)
        found = part.mapInArrow(task, "block long, at binary, n binary, change binary")
        table = found.groupBy("block").applyInArrow(mean, "block long, change binary").toArrow()
        # The next turn sends the vectors anew; every executor keeps its copies until then.
        sent.destroy()
        for block, change in zip(table["block"].to_pylist(), table["change"].to_pylist()):
            moved = rows[block * BLOCK : (block + 1) * BLOCK]
            moved += np.frombuffer(change, "<f4").reshape(-1, WIDTH + 1)[: len(moved)]
    return rows


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probabilities (base 10) of every row of ``docs`` (``doc_id, text``).

    The model learns from the rows where ``held_out`` is not true.  Tokens are
    words, A-Z read as a-z, and one end per text; null counts as an empty text.
    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each token by its training count alone, one
    added to each) and ``score`` (the model's).
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learn = rows.where(~F.col("held_out"))
    counts = reliable_checkpoint(word_counts(learn))
    words, n = most_frequent(counts)
    often = (n >= OFTEN) & (words != END)
    frequent = words[often]
    own = spark.createDataFrame(pa.table({"word": pa.array(np.append(frequent, END))}))
    others = counts.join(own, "word", "left_anti")
    shared = np.zeros((2, ENDINGS))
    for r in others.groupBy("ending").agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect():
        shared[:, r["ending"]] = r["n"], r["v"]
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    ends = learn.count()
    units = Units(frequent, n[often], ends, shared[0])
    vectors = train_units(learn, units, totals[0])
    # A word's share of its unit, one added to each word and one word left for unseen ones.
    inside = np.zeros(units.size)
    inside[units.endings] = np.log10(shared.sum(axis=0) + 1)
    several = np.zeros(units.size, dtype=bool)
    several[units.endings] = True
    model = spark.sparkContext.broadcast((words, n, units, vectors, inside, several))

    def score(tokens: Tokens, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, n, units, vectors, inside, several = model.value
        times = np.zeros(tokens.hashes.size, dtype=np.int64)
        if words.size:
            at = np.searchsorted(words, tokens.hashes) % words.size
            times = np.where(words[at] == tokens.hashes, n[at], 0)
        times[0] = ends
        log = np.log10(times + 1.0)
        row = tokens.tokens
        starts = np.cumsum(tokens.sizes) - tokens.sizes
        runs = tokens.runs(units)
        by_unit = units.log_probabilities(vectors, *runs) / np.log(10) - inside[runs[2]]
        by_unit += np.where(several[runs[2]], log[row], 0.0)
        rare = (times == 0)[row]
        offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))])
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("held_out"), pa.array(tokens.sizes),
                pa.array(np.add.reduceat((times > 0)[row], starts, dtype=np.int64)),
                pa.array(np.add.reduceat(log[row], starts)), pa.array(np.add.reduceat(by_unit, starts)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.hashes[row[rare]])),
            ],
            names=["doc_id", "held_out", "n_tokens", "_known", "_base", "_score", "_rare"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, _known long, _base double, _score double, _rare array<long>"
    scored = reliable_checkpoint(_gather(rows, score, schema).withColumn("_row", F.monotonically_increasing_id()))
    rare = (
        scored.select("_row", F.explode("_rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("_row")
        .agg(F.count("n").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_log"))
    )
    more, log = F.coalesce("_more", F.lit(0)), F.coalesce("_log", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("_known") + more).alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        (F.col("_base") + log - F.col("n_tokens") * float(np.log10(totals[0] + totals[1] + 1))).alias("base_score"),
        (F.col("_score") + log).alias("score"),
    )
