"""Scoring documents with the help of weak labels.

Simple rules (labellers) each see one kind of bad text: insults, symbols in
place of prose, shouting, repetition. One of them looks for beginnings of
words that, in some labelled examples, give bad texts away. They overlap and err. Expectation
maximisation over the counts of all their answers in the corpus estimates how
often each speaks up on good and on bad documents, which gives every document
a probability of being bad. A linear scorer on hashed words, marks and shares
then learns these probabilities and scores all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.words import ANY_CASE, WordBlock, blocks, range_hashes, text_bytes, word_block

#: Words that insult somebody.
INSULTS = (
    "clown creep degenerate disgusting dumb dumbass filth filthy freak idiot idiotic idiots imbecile jerk loser losers lowlife"
    " moron moronic morons pathetic scum scumbag stupid trash vermin worthless wretch"
).split()
LABELLERS = ["insult", "insults", "telling_words", "symbols", "marked_words", "capitals", "few_words", "repeats", "prose"]
#: The scorer is fitted on about so many documents of the whole corpus; copies of a text are read once and carry their number.
FIT_DOCUMENTS = 12_000
#: At most about so many labelled examples are looked at for telling beginnings of words.
LABELLED_DOCUMENTS = 50_000
#: Beginnings of words, in bytes.
BEGINNINGS = (4, 6)
#: Hashed features; and in how many of the fitted documents a feature must occur to get a weight.
BUCKETS, LEAST_DOCUMENTS = 1 << 18, 15

_CODE = np.arange(256)
_LETTER = ((_CODE | 32) >= 97) & ((_CODE | 32) <= 122) | (_CODE >= 128)
_UPPER = (_CODE >= 65) & (_CODE <= 90)
_LOWER = (_CODE >= 97) & (_CODE <= 122)
_SPACE = (_CODE == 32) | (_CODE >= 9) & (_CODE <= 13)
_PLAIN = np.isin(_CODE, list(b".,;:'\"()-?"))
_SYMBOL = ~(_LETTER | _SPACE | _PLAIN | (_CODE >= 48) & (_CODE <= 57))


def _hashes_of(words: list[str]) -> np.ndarray:
    parts = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, parts)])
    return np.sort(range_hashes(np.frombuffer(b"".join(parts), np.uint8), ends[:-1], ends[1:], ANY_CASE))


@dataclass
class Readings:
    """What is read off a block of texts: the answers of the labellers, and hashed features by row."""

    first_row: int
    votes: np.ndarray
    rows: np.ndarray
    features: np.ndarray


def _counts(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(flags))
    return np.diff(sums[starts])


def _row_of(block: WordBlock) -> np.ndarray:
    return np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))


def _beginnings(raw: np.ndarray, words: WordBlock) -> np.ndarray:
    """For each length and word, the hash of the word's first bytes."""
    return np.stack([range_hashes(raw, words.begins, np.minimum(words.begins + n, words.ends), ANY_CASE) for n in BEGINNINGS])


def _is_in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(hashes.shape, bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def read_block(raw: np.ndarray, starts: np.ndarray, first_row: int, insults: np.ndarray, telling: np.ndarray) -> Readings:
    words, marks = word_block(raw, starts, first_row, ~_LETTER), word_block(raw, starts, first_row, ~_SYMBOL)
    n = len(starts) - 1
    word_row, mark_row = _row_of(words), _row_of(marks)
    n_words, n_marks = np.diff(words.bounds), np.diff(marks.bounds)
    insulting = np.bincount(word_row, _is_in(words.hashes, insults), minlength=n)
    tells = np.bincount(word_row, _is_in(_beginnings(raw, words), telling).any(axis=0), minlength=n) if len(telling) else np.zeros(n)
    upper, lower = _counts(_UPPER[raw], starts), _counts(_LOWER[raw], starts)
    symbols = _counts(_SYMBOL[raw], starts) / np.maximum(np.diff(starts), 1)

    order = np.lexsort((words.hashes, word_row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(word_row[order]) != 0)
    distinct = np.bincount(word_row[order], new, minlength=n) / np.maximum(n_words, 1)
    pairs = words.hashes[1:] == words.hashes[:-1]
    again = np.bincount(word_row[1:], pairs & (word_row[1:] == word_row[:-1]), minlength=n) / np.maximum(n_words, 1)
    capital = upper / np.maximum(upper + lower, 1)
    marked = n_marks / np.maximum(n_words, 1)

    votes = np.stack(
        [
            insulting >= 1,
            insulting >= 3,
            tells >= 1,
            (symbols > 0.03) & (n_marks >= 5),
            (marked > 0.25) & (n_marks >= 5),
            (capital > 0.4) & (n_words >= 5),
            (distinct < np.where(n_words < 200, 0.35, 0.12)) & (n_words >= 12),
            (again > 0.2) & (n_words >= 5),
            (symbols < 0.005) & (capital < 0.2) & (distinct > 0.3),
        ],
        axis=1,
    )
    measures = (symbols * 4, marked, capital, distinct, again, insulting / 8, tells / 8)
    shares = [np.minimum(x * 8, 7).astype(np.uint64) + np.uint64(8 * k) for k, x in enumerate(measures)]
    kept = order[new]
    features = np.concatenate([words.hashes[kept], marks.hashes, *shares])
    rows = np.concatenate([word_row[kept], mark_row, np.tile(np.arange(n), len(shares))])
    both = np.unique(rows.astype(np.uint64) * np.uint64(BUCKETS) + features % np.uint64(BUCKETS))
    return Readings(first_row, votes, (both // np.uint64(BUCKETS)).astype(np.int64), (both % np.uint64(BUCKETS)).astype(np.int64))


def _readings(column: pa.Array, telling: np.ndarray) -> Iterator[Readings]:
    insults = _hashes_of(INSULTS)
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        yield read_block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, insults, telling)


def _vote_counts(telling: np.ndarray) -> Callable:
    """How often each combination of answers occurs; a combination is a number with one bit for each labeller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << len(LABELLERS), np.int64)
        for batch in batches:
            for r in _readings(batch.column(0), telling):
                counts += np.bincount(r.votes @ (1 << np.arange(len(LABELLERS))), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"votes": seen, "documents": counts[seen]})

    return run


def _sample(telling: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in _readings(batch.column(0), telling):
                ends = np.searchsorted(r.rows, np.arange(len(r.votes) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(r.features, pa.int32()))
                copies = batch.column(1).slice(r.first_row, len(r.votes))
                yield pa.RecordBatch.from_pydict({"votes": r.votes @ (1 << np.arange(len(LABELLERS))), "features": lists, "copies": copies})

    return run


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many bad and good examples each beginning of a word occurs."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        is_bad = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
        for first, last in blocks(offsets):
            raw = data[offsets[first] : offsets[last]]
            words = word_block(raw, offsets[first : last + 1] - offsets[first], first, ~_LETTER)
            found = _beginnings(raw, words)
            rows = np.tile(_row_of(words), len(found))
            once = np.unique(np.rec.fromarrays([found.ravel(), rows]))
            hashes, which = np.unique(once.f0, return_inverse=True)
            bad = np.bincount(which, is_bad[first + once.f1], minlength=len(hashes)).astype(np.int64)
            every = np.bincount(which, minlength=len(hashes))
            yield pa.RecordBatch.from_pydict({"beginning": hashes.view(np.int64), "bad": bad, "good": every - bad})


def telling_beginnings(examples: DataFrame) -> np.ndarray:
    """Beginnings of words that are at least 100 times as common in bad examples (text, bad) as in good ones."""
    examples = examples.select("text", F.coalesce("bad", F.lit(False)).alias("bad"))
    totals = examples.agg(F.count("*").alias("n"), F.count_if("bad").alias("bad")).first()
    n_bad, n_good = totals["bad"], totals["n"] - totals["bad"]
    if not n_bad or not n_good:
        return np.zeros(0, np.uint64)
    counts = examples.mapInArrow(_count_beginnings, "beginning long, bad long, good long")
    counts = counts.groupBy("beginning").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    often = counts.where((F.col("bad") >= max(5, n_bad // 100)) & (F.col("bad") * n_good >= 100 * F.col("good") * n_bad))
    found = often.select("beginning").toArrow().column(0).to_numpy().astype(np.int64)
    return np.sort(found.view(np.uint64))


@dataclass
class Scorer:
    """Weights of the hashed features, the last one constant, and the beginnings of words it looks for."""

    weights: np.ndarray
    telling: np.ndarray


@dataclass
class LabelModel:
    """The share of bad documents, and how often each labeller speaks up on good and on bad ones."""

    share: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of a bad document for each row of answers."""
        odds = [np.log(r) @ votes.T + np.log1p(-r) @ (1 - votes.T) for r in self.rates]
        return 1 / (1 + np.exp(np.clip(odds[0] - odds[1] + np.log1p(-self.share) - np.log(self.share), -60, 60)))


def fit_labellers(votes: np.ndarray, documents: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation maximisation; it starts from "bad if a labeller of bad text speaks up".

    These labellers are written to be silent on good text. That belief counts
    as ten times the corpus with one false alarm in a thousand, so that a kind
    of bad text that only one labeller knows is not taken for its errors.
    """
    belief = np.zeros((2, votes.shape[1]))
    belief[0, :-1] = 10 * documents.sum()
    bad = np.where(votes[:, :-1].any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        sides = np.stack([(1 - bad) * documents, bad * documents])
        rates = (sides @ votes + 0.001 * belief + 0.5) / (sides.sum(axis=1, keepdims=True) + belief + 1)
        model = LabelModel(float((sides[1].sum() + 0.5) / (documents.sum() + 1)), rates)
        bad = model.posterior(votes)
    return model


def fit_scorer(rows: np.ndarray, features: np.ndarray, target: np.ndarray, copies: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on binary features; the last weight is the constant.

    Each document counts as often as it has copies.
    Only features that stand with the target far more, or far less, often than
    chance would have it get a weight; else the many harmless words of a long
    text would add up.
    """
    mean = np.average(target, weights=copies) if len(target) else 0
    count = np.bincount(features, copies[rows], minlength=BUCKETS)
    excess = np.bincount(features, copies[rows] * (target[rows] - mean), minlength=BUCKETS)
    known = np.flatnonzero((count >= LEAST_DOCUMENTS) & (np.abs(excess) > 5 * np.sqrt(count * mean * (1 - mean))))
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    keep = place[features] >= 0
    rows, at = rows[keep], place[features[keep]]
    weights, speed, constant = np.zeros(len(known)), np.full(len(known), 1e-8), -2.0
    constant_speed = 1e-8
    for _ in range(steps):
        score = np.bincount(rows, weights[at], minlength=len(target)) + constant
        error = copies * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target)
        slope = np.bincount(at, error[rows], minlength=len(known)) + 0.5 * weights
        speed += slope**2
        constant_speed += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
        constant -= 0.3 * error.sum() / np.sqrt(constant_speed)
    out = np.zeros(BUCKETS + 1)
    out[known], out[-1] = weights, constant
    return out


def _as_bits(votes: np.ndarray) -> np.ndarray:
    return (np.asarray(votes)[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)


def drawn_texts(texts: DataFrame, share: float) -> DataFrame:
    """Distinct texts that stand for about `share` of the rows: text, and copies, how many rows of the sample it makes up.

    A text with n rows makes up n * share of them, rounded up or down by its
    hash. So neither their number nor their mix depends on how often one text,
    or null, is repeated.
    """
    hashed = texts.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"), "text")
    chance = F.pmod(F.xxhash64(F.lit(1), "hash"), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.count("*") * F.lit(share) + chance).cast("long")
    drawn = hashed.groupBy("hash").agg(copies.alias("copies")).where("copies > 0")
    return hashed.join(F.broadcast(drawn), "hash").dropDuplicates(["hash"]).select("text", "copies")


def fit_quality(docs: DataFrame, examples: DataFrame | None = None) -> Scorer:
    """A scorer for texts like those of `docs` (column text).

    `examples` (text, bad) are labelled texts, of a number that fits one
    machine; they only help one labeller to its words.
    """
    telling = telling_beginnings(examples) if examples is not None else np.zeros(0, np.uint64)
    texts = docs.select("text")
    counted = texts.mapInArrow(_vote_counts(telling), "votes long, documents long").groupBy("votes").agg(F.sum("documents").alias("n"))
    answers = np.array([(r.votes, r.n) for r in counted.collect()], np.int64).reshape(-1, 2)
    model = fit_labellers(_as_bits(answers[:, 0]), answers[:, 1])
    share = min(1.0, FIT_DOCUMENTS / max(1, int(answers[:, 1].sum())))
    sample = drawn_texts(texts, share).mapInArrow(_sample(telling), "votes long, features array<int>, copies long").toArrow()
    lists = sample.column("features").combine_chunks()
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    rows = np.repeat(np.arange(len(lists)), np.diff(ends))
    target = model.posterior(_as_bits(sample.column("votes").to_numpy()))
    return Scorer(fit_scorer(rows, lists.flatten().to_numpy(), target, sample.column("copies").to_numpy()), telling)


def _score(scorer) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = scorer.value.weights
            rest = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "badness"}
            found = [np.zeros(0)]
            for r in _readings(batch.column("text"), scorer.value.telling):
                score = np.bincount(r.rows, own[r.features], minlength=len(r.votes)) + own[-1]
                found.append(1 / (1 + np.exp(-np.clip(score, -30, 30))))
            yield pa.RecordBatch.from_pydict({**rest, "badness": np.concatenate(found)})

    return run


def scored(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of `docs` with a last column badness, from 0 (good) to 1 (bad).

    Null and empty texts get a score like any other. A column that is already
    called badness is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    kept = [f for f in docs.schema.fields if f.name != "badness"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "badness double"])
    return docs.mapInArrow(_score(shared), schema)
