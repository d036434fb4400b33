"""Finding phrases whose words stand together more often than chance.

Phrases are counted by length. A phrase can only be frequent if the phrase
without its last word and the one without its first word are, so every text
position carries the state of the frequent phrase that begins there, and only
neighbouring states are counted. The frequent ones among these pairs become a
trie of one more level, kept as a double array and sent to all tasks, in which
numpy moves all positions on at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.pieces import ragged
from hostlens.llm.tables import in_small_batches, staged
from hostlens.llm.words import EXACT, SPACE, blocks, mix, range_hashes, text_bytes, word_block

#: At most about so many words or phrases (a few hundred MB with working space) are sent to the tasks at once.
PART_ROWS = 1_000_000
#: Characters that end a piece of text; phrases don't reach over them.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
#: About so many bytes of text, or so many positions, are worked on at once.
_BLOCK_BYTES = 1 << 18
_SLICE_STATES = 1 << 16
#: To find room for a state's children, about so many places are looked at.
_TRIED_PLACES = 1 << 14
_BETWEEN = SPACE | PIECE_ENDS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NONE = -1
PHRASE_COLUMNS = ["lang", "phrase", "words", "n", "without_last", "without_first"]


class DoubleArray:
    """One level of a trie: from a state and the state of the next position to that of the longer phrase.

    The children of a state share a shift; child `c` of state `s` is state
    `offset + shift[s] + c`, if `parent` says that this place belongs to `s`.
    The states of this part are `low` to `low + len(shift) - 1`.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, offset: int):
        order = np.lexsort((second, first))
        self.offset, self.low = offset, int(first.min())
        self.shift = np.zeros(int(first.max()) - self.low + 1, np.int64)
        begins = np.flatnonzero(np.append(True, np.diff(first[order]) != 0))
        sizes = np.diff(np.append(begins, len(order)))
        taken = np.zeros(2 * len(order) + int(second.max() - second.min()) + 2, bool)
        end, draw = 0, np.random.default_rng(7)
        for group in np.argsort(-sizes, kind="stable"):
            if sizes[group] == 1:
                break
            children = second[order[begins[group] : begins[group] + sizes[group]]]
            steps = children - children[0]
            # Room is looked for at random among the places in use; only without any does the array grow.
            tried = draw.integers(0, end + 1, min(256, 1 + _TRIED_PLACES // len(steps)))
            fits = tried[~taken[np.minimum(tried[:, None] + steps, len(taken) - 1)].any(axis=1)]
            at = int(fits.min()) if len(fits) else end
            if at + steps[-1] >= len(taken):
                taken = np.append(taken, np.zeros(len(taken) + int(steps[-1]), bool))
            taken[at + steps] = True
            end = max(end, at + int(steps[-1]) + 1)
            self.shift[first[order[begins[group]]] - self.low] = at - children[0]
        single = order[begins[sizes == 1]]
        places = np.flatnonzero(~taken)[: len(single)]
        if len(places) < len(single):
            places = np.append(places, len(taken) + np.arange(len(single) - len(places)))
        self.shift[first[single] - self.low] = places - second[single]
        #: The state of each phrase, in the order in which they were given.
        self.states = self.offset + self.shift[first - self.low] + second
        self.parent = np.full(int(self.states.max()) - offset + 1, _NONE, np.int64)
        self.parent[self.states - offset] = first

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "states"}

    def move(self, states: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The states after one more word, or _NONE."""
        moved = np.full(len(states), _NONE, np.int64)
        here = np.flatnonzero((states >= self.low) & (states < self.low + len(self.shift)) & (following != _NONE))
        places = self.shift[states[here] - self.low] + following[here]
        inside = (places >= 0) & (places < len(self.parent))
        here, places = here[inside], places[inside]
        known = self.parent[places] == states[here]
        moved[here[known]] = places[known] + self.offset
        return moved


def _language_hashes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A hash for the language of each row, and the languages."""
    names = pc.fill_null(column, "und").cast(pa.string())
    raw, offsets = text_bytes(names)
    return range_hashes(raw, offsets[:-1], offsets[1:], EXACT), names


def _words_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Blocks of words: their hashes by language, their rows, the block, and its bytes."""
    raw, offsets = text_bytes(batch.column("text"))
    languages, _ = _language_hashes(batch.column("lang"))
    for first, last in blocks(offsets, _BLOCK_BYTES):
        part = raw[offsets[first] : offsets[last]]
        block = word_block(part, offsets[first : last + 1] - offsets[first], first, _BETWEEN)
        rows = np.repeat(np.arange(first, last), np.diff(block.bounds))
        yield mix(block.hashes + mix(languages[rows])), rows, block, part


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, languages = _language_hashes(batch.column("lang"))
        for hashes, rows, block, raw in _words_of(batch):
            known, pick, counts = np.unique(hashes, return_index=True, return_counts=True)
            sizes = (block.ends - block.begins)[pick]
            data = _LOWER[raw[ragged(block.begins[pick], sizes)]]
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            words = pa.StringArray.from_buffers(len(pick), pa.py_buffer(ends), pa.py_buffer(data))
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": languages.take(pa.array(rows[pick])),
                    "word": words,
                    "hash": pa.array(known.view(np.int64)),
                    "n": pa.array(counts, pa.int64()),
                }
            )


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def _find_words(words, last: bool) -> Callable:
    """Lists of states: those of the frequent words, with _NONE for others and before each piece of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, states = words.value
        for batch in batches:
            for own, rows, block, raw in _words_of(batch):
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                passed = np.append(0, np.cumsum(PIECE_ENDS[raw]))
                new_piece = passed[block.begins[1:]] != passed[block.ends[:-1]]
                new = np.append(True, new_piece | (np.diff(rows) != 0))[: len(rows)]
                found = np.full(len(rows) + int(new.sum()), _NONE, np.int64)
                found[np.arange(len(rows)) + np.cumsum(new)] = np.where(hashes[at] == own, states[at], _NONE)
                part = batch.slice(block.first_row, len(block.bounds) - 1)
                if "states" in batch.schema.names:
                    found = np.maximum(found, _flat(part.column("states")))
                kept = {} if last else {"lang": part.column("lang"), "text": part.column("text")}
                yield pa.RecordBatch.from_pydict({**kept, "states": _lists(found, np.append(0, np.cumsum(1 + new))[block.bounds])})

    return run


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some texts at a time, with their states and the places where the lists end."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("states")).to_numpy(zero_copy_only=False)
        for first, last in blocks(np.append(0, np.cumsum(lengths, dtype=np.int64)), _SLICE_STATES):
            part = batch.slice(first, last - first)
            yield part, _flat(part.column("states")), np.append(0, np.cumsum(lengths[first:last], dtype=np.int64))


def _following(states: np.ndarray) -> np.ndarray:
    """The state of the next position. Every list begins with _NONE, so none is taken from the next list."""
    return np.append(states[1:], _NONE)


def _move(trie, last: bool) -> Callable:
    """Add what one part of a level finds; the last part makes it the new states."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, states, ends in _slices(batches):
            moved = trie.value.move(states, _following(states))
            if "moved" in part.schema.names:
                moved = np.maximum(moved, _flat(part.column("moved")))
            lists = {"states": _lists(moved, ends)} if last else {"states": part.column("states"), "moved": _lists(moved, ends)}
            yield pa.RecordBatch.from_pydict(lists)

    return run


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, states, _ in _slices(batches):
        following = _following(states)
        both = np.flatnonzero((states != _NONE) & (following != _NONE))
        pairs, accepted = np.unique(states[both] << 32 | following[both], return_inverse=True)
        counts = np.bincount(accepted, minlength=len(pairs))
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int64()), "n": pa.array(counts, pa.int64())})


def _ranges(rows: DataFrame, column: str) -> list[Column]:
    """Conditions that split the rows into parts that a task can hold, none of them empty, by ranges of `column`."""
    parts = 1 + rows.count() // PART_ROWS
    low, high = rows.agg(F.min(column), F.max(column)).first()
    width = (high - low) // parts + 1
    ranges = [F.col(column).between(at, min(at + width - 1, high)) for at in range(low, high + 1, width)]
    return [r for r in ranges if parts == 1 or not rows.where(r).isEmpty()]


def _word_level(words: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frequent words with a state each, and the texts as lists of these states."""
    spark, corpus, tables, offset = docs.sparkSession, docs, [], 0
    ranges = _ranges(words, "hash")
    for place, in_range in enumerate(ranges, 1):
        part = words.where(in_range).toArrow()
        states, hashes = offset + np.arange(len(part)), part["hash"].to_numpy().view(np.uint64)
        offset += len(part)
        tables.append(staged(spark.createDataFrame(part.append_column("state", pa.array(states))), "words_with_states"))
        order = np.argsort(hashes)
        sent, last = spark.sparkContext.broadcast((hashes[order], states[order])), place == len(ranges)
        columns = "states array<long>" if last else "lang string, text string, states array<long>"
        corpus = staged(corpus.mapInArrow(_find_words(sent, last), columns), "states")
    return _union(tables), corpus


def _next_level(pairs: DataFrame, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frequent pairs of states with a state each, and the texts as lists of these states."""
    spark, tables, offset = corpus.sparkSession, [], 0
    ranges = _ranges(pairs, "first")
    for place, in_range in enumerate(ranges, 1):
        part = pairs.where(in_range).toArrow()
        trie = DoubleArray(part["first"].to_numpy(), part["second"].to_numpy(), offset)
        offset += len(trie.parent)
        tables.append(staged(spark.createDataFrame(part.append_column("state", pa.array(trie.states))), "phrases_with_states"))
        last = place == len(ranges)
        columns = "states array<long>" if last else "states array<long>, moved array<long>"
        corpus = staged(corpus.mapInArrow(_move(spark.sparkContext.broadcast(trie), last), columns), "states")
    return _union(tables), corpus


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


@in_small_batches
def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to `longest` words that stand in the texts of their language `least` times or more.

    `docs` has the columns lang and text; null languages are called und, and
    null texts are empty. Letters A-Z count as a-z. Words are what spaces and
    tabs separate in the pieces between `PIECE_ENDS`. Returns the phrases
    (lang, phrase, words, n, and for more than one word the phrases
    without_last and without_first word) and the number of all words of each
    language (lang, total). The places of a phrase may overlap.

    Words are told apart by 64-bit hashes. There may be 2**31 frequent phrases
    of each length; they are sent to the tasks in parts of bounded size.
    """
    docs = docs.select("lang", "text")
    counted = docs.mapInArrow(_count_words, "lang string, word string, hash long, n long")
    words = staged(counted.groupBy("lang", "word").agg(F.min("hash").alias("hash"), F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    none = F.lit(None).cast("string")
    if frequent.isEmpty():
        return frequent.select("lang", "word", F.lit(1), "n", none, none).toDF(*PHRASE_COLUMNS), totals

    level, corpus = _word_level(frequent, docs)
    level = level.select("state", "lang", F.col("word").alias("phrase"), "n", F.col("word").alias("last"), none.alias("without_last"), none.alias("without_first"))
    levels = [level.withColumn("words", F.lit(1))]
    for size in range(2, longest + 1):
        pairs = corpus.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        pairs = staged(pairs.select(F.shiftright("pair", 32).alias("first"), F.col("pair").bitwiseAND(2**32 - 1).alias("second"), "n"), "pairs")
        if pairs.isEmpty():
            break
        longer, corpus = _next_level(pairs, corpus)
        first = level.select(F.col("state").alias("first"), "lang", F.col("phrase").alias("without_last"))
        second = level.select(F.col("state").alias("second"), F.col("phrase").alias("without_first"), "last")
        longer = longer.join(first, "first").join(second, "second").withColumn("phrase", F.concat_ws(" ", "without_last", "last"))
        level = staged(longer.select(*level.columns), "phrases")
        levels.append(level.withColumn("words", F.lit(size)))
    return _union(levels).select(*PHRASE_COLUMNS), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, contained_percent: int = 100) -> DataFrame:
    """The `top` phrases of each language whose words attract each other most.

    A phrase of two or more words is cut in two where this explains it best:
    where the score, 1000 times its count over the count expected if both parts
    were independent, rounded down, is lowest (the earliest such cut). Phrases
    of which `contained_percent` or more stand inside one longer frequent
    phrase are left out. Equal scores are ranked by count, then by phrase.
    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n
    (all words of the language) and score. No texts or no frequent phrases give
    no rows. For the meaning of the other parameters see `frequent_phrases`.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    parts = F.explode(F.array("without_last", "without_first")).alias("phrase")
    around = phrases.where("words > 2").select("lang", parts, "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    alone = F.coalesce(100 * F.col("around") < contained_percent * F.col("n"), F.lit(True))
    own = phrases.where("words > 1").join(around, ["lang", "phrase"], "left").where(alone)

    words = F.split("phrase", " ", -1)
    cut = own.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cut = cut.withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
    cut = cut.withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.col("words")), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cut = cut.join(totals.withColumnRenamed("total", "n"), "lang")
    score = F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = lowest.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: the best of each of 64 shares of it are ranked together.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ahead = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
