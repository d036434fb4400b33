"""Encoding texts as SentencePiece ids, and decoding them.

The distinct words of a block of text are laid out as a lattice: all their
substrings up to the longest piece are joined to the piece table by hash, and
what is found are the edges of each word. A fold over the edges then picks the
pieces: for a unigram model the path of the highest total score (Viterbi), for
a BPE model the path that repeated merging of the best neighbours leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hostlens.llm.words import EXACT, blocks, range_hashes, running_sums, text_bytes

SPACE_MARK = "▁"
_NONE = np.iinfo(np.int32).max
_TABLE_BITS = 22
#: So much text is encoded at once. Workers keep most of the memory that a block took, about 100 times its bytes.
_BLOCK_BYTES = 1 << 18
_KNOWN_IDS = 1 << 21


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes starts[i] .. starts[i] + counts[i] - 1, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class PieceTable:
    """The pieces of a model that reads spaces as part of words and falls back to single bytes."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        normal.sort(key=lambda i: (-model.get_score(i), i))
        #: Pieces by falling score: an edge is known by its place in this order.
        self.ids = np.array(normal, np.int32)
        self.scores = np.array([model.get_score(i) for i in normal])
        texts = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in normal]
        self.longest = max(map(len, texts))
        parts = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, parts)])
        raw = np.frombuffer(b"".join(parts), np.uint8)
        sums, shifts = running_sums(raw, EXACT)
        hashes = (sums[ends[1:]] - sums[ends[:-1]]) * shifts[ends[:-1]]
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[hashes >> np.uint64(64 - _TABLE_BITS)] = True
        #: ASCII characters in no piece: they stand alone.
        self.alone = np.zeros(256, bool)
        self.alone[:128] = np.bincount(raw, minlength=256)[:128] == 0
        #: Bytes of every id, for decoding.
        known = dict(zip(normal, parts, strict=True)) | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        by_id = [known.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(b) for b in by_id])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the pieces, or _NONE."""
        found = np.full(len(hashes), _NONE, np.int32)
        maybe = np.flatnonzero(self.table[hashes >> np.uint64(64 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        found[maybe[same]] = self.order[at[same]]
        return found


def lattice(pieces: PieceTable, raw: np.ndarray, chars: np.ndarray, word_end: np.ndarray) -> np.ndarray:
    """Edges [i, n]: the piece made of n characters from character i on, within its word.

    `chars` has the byte at which each character begins, and the end of the
    last; `word_end` has for each character the character that ends its word.
    """
    edges = np.full((len(chars) - 1, pieces.longest + 1), _NONE, np.int32)
    sums, shifts = running_sums(raw, EXACT)
    sums, shifts = sums[chars], shifts[chars]
    at = np.arange(len(word_end))
    room = word_end - at
    for n in range(1, pieces.longest + 1):
        at = at[room[at] >= n]
        edges[at, n] = pieces.find((sums[at + n] - sums[at]) * shifts[at])
    return edges


def merge_path(edges: np.ndarray, word: np.ndarray) -> np.ndarray:
    """True for each character that begins a piece, after merging the best neighbours again and again."""
    begins = np.ones(len(word), bool)
    start, end, of = np.arange(len(word)), np.arange(1, len(word) + 1), word
    while len(start) > 1:
        length = end[1:] - start[:-1]
        fits = (of[1:] == of[:-1]) & (length < edges.shape[1])
        rank = np.where(fits, edges[start[:-1], np.where(fits, length, 0)], _NONE)
        rank = np.append(rank, _NONE)
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        sizes = np.diff(np.append(first, len(of)))
        best = np.repeat(np.minimum.reduceat(rank, first), sizes)
        chosen = np.flatnonzero((rank == best) & (rank != _NONE))
        if not len(chosen):
            break
        run = np.flatnonzero(np.append(True, np.diff(chosen) > 1))
        offset = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
        chosen = chosen[offset % 2 == 0]
        begins[start[chosen + 1]] = False
        end[chosen] = end[chosen + 1]
        stay = best != _NONE
        stay[chosen + 1] = False
        start, end, of = start[stay], end[stay], of[stay]
    return begins


def viterbi_path(edges: np.ndarray, word: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """True for each character that begins a piece on the path of the highest total score of its word."""
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(word)))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    unknown = scores.min() - 10
    scores = np.append(scores, -np.inf)
    best = np.zeros(len(word) + len(first) + 1)
    back = np.zeros(len(best), int)
    base = first + np.argsort(np.argsort(first))
    for k in range(1, int(sizes.max(initial=0)) + 1):
        live = int(np.searchsorted(-sizes, -k, "right"))
        at, total, step = first[:live] + k, np.full(live, -np.inf), np.ones(live, int)
        for n in range(1, min(k, edges.shape[1] - 1) + 1):
            edge = np.minimum(edges[at - n, n], len(scores) - 1)
            score = scores[edge]
            if n == 1:
                score = np.where(np.isinf(score), unknown, score)
            new = best[base[:live] + k - n] + score
            better = new > total
            total[better], step[better] = new[better], n
        best[base[:live] + k], back[base[:live] + k] = total, step
    begins = np.zeros(len(word), bool)
    at, live = sizes.copy(), np.arange(len(first))
    while len(live):
        at[live] -= back[base[live] + at[live]]
        begins[first[live] + at[live]] = True
        live = live[at[live] > 0]
    return begins


def _encode_words(pieces: PieceTable, text: np.ndarray, sizes: np.ndarray, unigram: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words of the given numbers of bytes that stand one after the other, and how many each has."""
    chars = np.flatnonzero((text & 0xC0) != 0x80)
    word_bytes = np.cumsum(sizes)
    word = np.searchsorted(word_bytes, chars, "right")
    word_end = np.searchsorted(chars, word_bytes)[word]
    chars = np.append(chars, len(text))
    edges = lattice(pieces, text, chars, word_end)
    first = np.flatnonzero(viterbi_path(edges, word, pieces.scores) if unigram else merge_path(edges, word))
    length = np.diff(np.append(first, len(word)))
    edge = edges[first, length]
    known = edge != _NONE
    count = np.where(known, 1, chars[first + length] - chars[first])
    ids = pieces.byte_ids[text[ragged(chars[first], count)]]
    ids[(np.cumsum(count) - count)[known]] = pieces.ids[edge[known]]
    return ids, np.bincount(word[first], count, minlength=len(sizes)).astype(np.int64)


class KnownWords:
    """The ids of the words that a task has met, by hash; it starts anew when they are more than `_KNOWN_IDS`."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])


def _encode_block(
    pieces: PieceTable, words: KnownWords, raw: np.ndarray, offsets: np.ndarray, unigram: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the rows of one block, and where each row's ids begin."""
    space, alone = raw == 32, pieces.alone[raw]
    starts = np.zeros(len(raw), bool)
    starts[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(starts)
    ends = np.append(begins[1:], len(raw))
    hashes, pick, which = np.unique(range_hashes(raw, begins, ends, EXACT), return_index=True, return_inverse=True)
    if len(words.ids) > _KNOWN_IDS:
        words.forget()
    new = ~words.places(hashes)[1]
    if new.any():
        sizes = (ends - begins)[pick[new]]
        words.add(hashes[new], *_encode_words(pieces, raw[ragged(begins[pick[new]], sizes)], sizes, unigram))
    at = words.places(hashes)[0][which]
    counts = words.counts[at]
    before = np.concatenate(([0], np.cumsum(counts)))
    return words.ids[ragged(words.starts[at], counts)], before[np.searchsorted(begins, offsets)]


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != name}
    return pa.RecordBatch.from_pydict({**columns, name: values})


def _encode(table, unigram: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = KnownWords()
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets, _BLOCK_BYTES):
                part = batch.slice(first, last - first)
                raw, at = text_bytes(_with_spaces(part.column("text")))
                ids, at = _encode_block(table.value, words, raw, at, unigram) if len(raw) else (np.zeros(0, np.int32), at)
                yield _with_column(part, "token_ids", pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())))

    return run


def _with_spaces(text: pa.Array) -> pa.Array:
    """The texts as models read them: with a space before each that isn't empty."""
    text = pc.replace_substring(text.cast(pa.large_string()), SPACE_MARK, " ")
    before, after = pa.scalar(" ", text.type), pa.scalar("", text.type)
    return pc.if_else(pc.equal(pc.binary_length(text), 0), text, pc.binary_join_element_wise(before, text, after))


def _extended(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encoded(docs: DataFrame, model_path: str, unigram: bool = False) -> DataFrame:
    """The rows of `docs` with the token ids of their column text in a last column, token_ids.

    The ids are those that the SentencePiece model itself gives a text, without
    begin and end marks. The model must be of the kind that keeps white space,
    puts a space before the text and writes unknown characters as bytes; say
    whether it is a unigram or a BPE model. Null and empty texts have no ids.
    A column that is already called token_ids is replaced; all others stay.
    Only the piece table, whose size is the model's, is sent to the executors;
    the texts are neither shuffled nor cut.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_path))
    return docs.mapInArrow(_encode(table, unigram), _extended(docs, "token_ids", T.ArrayType(T.IntegerType())))


def _decode(table) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = table.value
        for batch in batches:
            lists = pc.fill_null(batch.column("token_ids"), pa.scalar([], batch.column("token_ids").type))
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)))
            before = np.append(0, np.cumsum(pieces.lengths[ids]))
            raw = pieces.bytes[ragged(pieces.starts[ids], pieces.lengths[ids])].tobytes()
            texts = [raw[a:b].decode("utf-8", "replace")[1:] for a, b in zip(before[ends[:-1]], before[ends[1:]], strict=True)]
            yield _with_column(batch, "decoded", pa.array(texts, pa.string()))

    return run


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """The rows of `tokens` with the text of their column token_ids in a last column, decoded.

    No ids give an empty text. The mark that models use for a space comes back
    as a space; every other text comes back as it was.
    """
    table = tokens.sparkSession.sparkContext.broadcast(PieceTable(model_path))
    return tokens.mapInArrow(_decode(table), _extended(tokens, "decoded", T.StringType()))


def encoded_and_decoded(docs: DataFrame, model_path: str, unigram: bool = False) -> DataFrame:
    """The rows of `docs` with both token_ids and decoded, worked out in one pass over the texts."""
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_path))
    encode, decode = _encode(table, unigram), _decode(table)
    schema = _extended(docs, "token_ids", T.ArrayType(T.IntegerType()))
    schema = T.StructType([f for f in schema.fields if f.name != "decoded"] + [T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(lambda batches: decode(encode(batches)), schema)
