"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of each ends at the
same byte, the sequences can be cut, and what lies between two cuts belongs
together. The bytes at which tokens end are running sums of their lengths, and
those that both sequences have are the cuts.

Both kinds of tokenizer read a space as the beginning of a word, and neither
joins what stands before it to it. So a text falls into words that can be
aligned each by itself, and a task does so once for each word that it meets.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, compress, pairwise, repeat
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.pieces import SPACE_MARK
from hostlens.llm.tables import staged
from hostlens.llm.words import blocks, text_bytes

#: A space after a character that is no white space begins a new word, unless it ends the text.
WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*(?: \Z)?")
#: Without any of these, every space begins a new word.
JOINED_SPACE = re.compile(r"\s | \Z")
#: A task forgets words that it met once when all have more characters than this (about 100 MB with all that is kept).
KNOWN_CHARACTERS = 2 << 20
#: So many pairs of ids, with their counts, are sent to the tasks at once (about 70 MB).
PART_PAIRS = 4_000_000
_BLOCK_BYTES = 1 << 20
_BLOCK_LINKS = 1 << 18
_WORDS_AT_ONCE = 200
#: What the tokenizers return takes far more room than the words.
_WORDS_ENCODED_AT_ONCE = 10_000


class Word(NamedTuple):
    """What both tokenizers make of a word; `groups` is None if they don't spell it."""

    groups: str | None
    links: bytes
    n_a: int
    n_b: int


def shown_bytes() -> dict[str, int]:
    """The bytes behind the characters in which byte-level vocabularies are written.

    Printable characters of Latin-1 stand for their own byte, the other bytes
    for the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def shared_ends(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens of both sequences end: the number of tokens of each up to there, and the byte."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    at = np.searchsorted(ends_a, ends_b)
    both = np.flatnonzero(ends_a[at] == ends_b)
    return at[both] + 1, both + 1, ends_b[both]


def words_of(text: str | None) -> list[str]:
    """The words of a space and the text, without the space that each begins with."""
    if not text:
        return []
    if text[0] != " " and not JOINED_SPACE.search(text):
        return text.split(" ")
    return [word[1:] for word in WORD.findall(" " + text)]


class Aligner:
    """Two tokenizers, and the words that they have met."""

    #: Known words that later blocks of text had too.
    met_again: frozenset[str] = frozenset()

    def __init__(self, byte_level: str, sentence_pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces)
        shown = shown_bytes()
        size = self.a.get_vocab_size()
        self.bytes_a = [bytes(shown.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(size)]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in pieces]
        self.lengths_a, self.lengths_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        self.names_a, self.names_b = [f"{i}|" for i in range(size)], [str(i) for i in range(len(pieces))]
        #: The fields of `Word` for each known word.
        self.known: dict[str, tuple] = {}
        self.characters = 0

    def texts(self, texts: list[str | None]) -> list[Word]:
        split = list(map(words_of, texts))
        self.learn(split)
        return [self.text(words) for words in split]

    def learn(self, texts: list[list[str]]) -> None:
        """Align the words of the texts that aren't known yet."""
        if self.characters > KNOWN_CHARACTERS:
            self._forget()
        met = set(chain.from_iterable(texts))
        again = met & self.known.keys()
        self.met_again |= again
        words = list(met - again)
        for at in range(0, len(words), _WORDS_ENCODED_AT_ONCE):
            self._encode(words[at : at + _WORDS_ENCODED_AT_ONCE])
        self.characters += sum(map(len, words))

    def _forget(self) -> None:
        """Keep the words that several blocks of text had since the last time, unless these are too many as well."""
        self.characters = sum(map(len, self.met_again))
        if 2 * self.characters > KNOWN_CHARACTERS:
            self.met_again, self.characters = frozenset(), 0
        self.known = {word: self.known[word] for word in self.met_again}
        self.met_again = frozenset()

    def _encode(self, words: list[str]) -> None:
        """Encode many words as one text; white space at the end of a word would join the next one."""
        alone = [w for w in words if not w or w[-1].isspace()]
        words = [w for w in words if w and not w[-1].isspace()] if alone else words
        parts = [words[at : at + _WORDS_AT_ONCE] for at in range(0, len(words), _WORDS_AT_ONCE)]
        for part, ids_a, ids_b in zip(parts, *self._ids(list(map(" ".join, parts))), strict=True):
            raw = list(map(str.encode, part))
            if not (self._spells(b" " + b" ".join(raw), ids_a, ids_b) and self._align(part, raw, ids_a, ids_b)):
                alone += part
        self._encode_alone(alone)

    def _ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        return ids_a, self.b.encode(texts, num_threads=1)

    def _encode_alone(self, words: list[str]) -> None:
        ids_a, ids_b = self._ids(words)
        raw = list(map(str.encode, words))
        spelled = [self._spells(b" " + w, a, b) for w, a, b in zip(raw, ids_a, ids_b, strict=True)]
        self.known.update(zip(words, repeat(Word(None, b"", 0, 0))))
        words, raw, ids_a, ids_b = (list(compress(x, spelled)) for x in (words, raw, ids_a, ids_b))
        for at in range(0, len(words), _WORDS_AT_ONCE):
            part = slice(at, at + _WORDS_AT_ONCE)
            self._align(words[part], raw[part], list(chain.from_iterable(ids_a[part])), list(chain.from_iterable(ids_b[part])))

    def _spells(self, text: bytes, a: Iterable[int], b: Iterable[int]) -> bool:
        return b"".join([self.bytes_a[i] for i in a]) == text == b"".join([self.bytes_b[i] for i in b])

    def _align(self, words: list[str], raw: list[bytes], a: list[int], b: list[int]) -> bool:
        """Align words as one sequence, if each of them ends at a cut."""
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        to_a, to_b, cuts = shared_ends(self.lengths_a[ids_a], self.lengths_b[ids_b])
        word_ends = np.cumsum(np.array(list(map(len, raw))) + 1)
        lasts = np.searchsorted(cuts, word_ends)
        if (cuts[lasts] != word_ends).any():
            return False
        # The last tokens of both sides end together.
        last_a, last_b = ids_a[to_a - 1], ids_b[to_b - 1]
        links = (last_a << 32 | last_b).tobytes()
        groups = list(map(add, map(self.names_a.__getitem__, last_a.tolist()), map(self.names_b.__getitem__, last_b.tolist())))
        from_a, from_b = np.append(0, to_a[:-1]), np.append(0, to_b[:-1])
        long = np.flatnonzero((to_a - from_a > 1) | (to_b - from_b > 1))
        for k, a0, a1, b0, b1 in zip(*(x.tolist() for x in (long, from_a[long], to_a[long], from_b[long], to_b[long])), strict=True):
            groups[k] = f"{','.join(map(str, a[a0:a1]))}|{','.join(map(str, b[b0:b1]))}"
        bounds = [0, *(lasts + 1).tolist()]
        n_a, n_b = (np.diff(to[lasts], prepend=0).tolist() for to in (to_a, to_b))
        texts = [";".join(groups[first:last]) for first, last in pairwise(bounds)]
        self.known.update(zip(words, zip(texts, [links[8 * first : 8 * last] for first, last in pairwise(bounds)], n_a, n_b, strict=True), strict=True))
        return True

    def text(self, words: list[str]) -> Word:
        """The alignment of a text from that of its words."""
        if not words:
            return Word("", b"", 0, 0)
        groups, links, n_a, n_b = zip(*map(self.known.__getitem__, words), strict=True)
        return Word("", b"", 0, 0) if None in groups else Word(";".join(groups), b"".join(links), sum(n_a), sum(n_b))


@contextmanager
def _uncollected() -> Iterator[None]:
    """Known words form no cycles, so the garbage collector need not walk over them again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _align(models) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*models.value)
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets, _BLOCK_BYTES):
                part = batch.slice(first, last - first)
                with _uncollected():
                    found = aligner.texts(part.column("text").to_pylist())
                bounds = np.cumsum([0, *(len(f.links) // 8 for f in found)])
                links = np.frombuffer(b"".join(f.links for f in found), np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "n_a": pa.array([f.n_a for f in found], pa.int64()),
                        "n_b": pa.array([f.n_b for f in found], pa.int64()),
                        "groups": pa.array([f.groups for f in found], pa.string()),
                        "links": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(links, pa.int64())),
                    }
                )

    return run


def aligned_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """The tokens of two tokenizers for every row of (id, text), cut where tokens of both end.

    `byte_level_path` names a byte-level BPE file of the tokenizers library (A),
    which reads a space and the text; `pieces_path` a SentencePiece BPE model (B)
    that keeps white space and puts that space there itself. Marks for special
    tokens are plain text. Returns id, n_a and n_b (numbers of tokens), groups
    (such as `5,6|7;8|9`: ids of A, then of B, between two cuts) and links, with
    a_id * 2**32 + b_id for the two tokens that end at each cut.

    Null and empty texts, and those that a tokenizer doesn't spell as they are
    (B takes U+2581 for a space), have no tokens. `id` may be null or repeated.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    kind = docs.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_a long, n_b long, groups string, links array<long>"
    return docs.select("id", "text").mapInArrow(_align(models), columns)


def _add_counts(table) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            lengths = pc.list_value_length(batch.column("links")).to_numpy(zero_copy_only=False)
            for first, last in blocks(np.append(0, np.cumsum(lengths, dtype=np.int64)), _BLOCK_LINKS):
                part = batch.slice(first, last - first)
                own = part.column("links").flatten().to_numpy(zero_copy_only=False)
                at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                known = pairs[at] == own
                bounds = np.append(0, np.cumsum(lengths[first:last], dtype=np.int64))
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                for name, values in (("count_sum", counts), ("n_best", best)):
                    before = np.append(0, np.cumsum(np.where(known, values[at], 0)))[bounds]
                    columns[name] = pc.add(columns[name], pa.array(np.diff(before), pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Add how common the links of each row are: count_sum and n_best.

    An id pair counts as often as it is linked in all rows. count_sum adds up
    these counts over a row's links; n_best is how many of them have the highest
    count of all pairs with the same id of B. `rows` must have the column links,
    without nulls; columns of the two names are replaced, all others stay.
    """
    pairs = rows.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1))
    pairs = staged(pairs.withColumn("best", (F.col("n") == F.max("n").over(of_b)).cast("long")), "link_counts")
    rows = rows.withColumns({"count_sum": F.lit(0).cast("long"), "n_best": F.lit(0).cast("long")})
    parts = 1 + pairs.count() // PART_PAIRS
    for part in range(parts):
        # The sums of all parts add up, so any number of pairs can be sent, one part after the other.
        table = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        if len(table):
            sent = rows.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])
            rows = rows.mapInArrow(_add_counts(sent), rows.schema)
            rows = staged(rows, "counted_links") if parts > 1 else rows
    return rows
