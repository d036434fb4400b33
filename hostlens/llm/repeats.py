"""Removing long strings of bytes that earlier documents already contain.

Every string of `length` bytes is named by the smallest hash among the shorter
strings inside it. Neighbouring strings mostly share that name, so a text falls
into segments, and equal strings meet under one name wherever they stand. The
names of the segments are counted first, and only segments whose name two
documents use are dealt out with their text. Each group sorts the strings in it
and keeps for every run of equal ones the first document, which decides the
rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.words import EXACT, blocks, mix, running_sums, text_bytes

#: Bytes of the strings whose hashes name the longer ones.
NAME_BYTES = 16
#: About how many bytes of text a group of segments comes from.
GROUP_BYTES = 1_000_000
#: Segments from about so many bytes of text are packed together, so that each group gets few rows from a task.
PACKED_BYTES = 1 << 24
_KINDS = {"docs": np.int64, "names": np.uint32, "starts": np.int32, "counts": np.int32, "text": np.uint8}


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes starts[i] .. starts[i] + counts[i] - 1, one range after the other."""
    ends = np.cumsum(counts, dtype=np.int32)
    skipped = (starts - (ends - counts)).astype(np.int32)
    return np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(skipped, counts)


def _string_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    sums, shifts = running_sums(raw, EXACT)
    return mix((sums[size:] - sums[:-size]) * shifts[: len(sums) - size])


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:])


def segments(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, starts and numbers of strings of the segments of the texts at `offsets`."""
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    names = _running_min(_string_hashes(raw, NAME_BYTES), length - NAME_BYTES + 1)
    inside = np.ones(len(names) + 1, bool)
    sizes = np.diff(offsets)
    cut = np.minimum(sizes, length - 1)
    ends = _ragged((offsets[1:] - cut).astype(np.int32), cut.astype(np.int32))
    inside[ends[ends < len(names)]] = False
    inside[-1] = False
    new = np.ones(len(names) + 1, bool)
    new[1:-1] = (names[1:] != names[:-1]) | (inside[1:-1] != inside[:-2])
    starts = np.flatnonzero(new)
    counts = np.diff(starts)
    starts = starts[:-1]
    kept = inside[starts]
    return names[starts[kept]], starts[kept].astype(np.int32), counts[kept].astype(np.int32)


def _packed(**values: np.ndarray) -> bytes:
    sizes = np.array([len(values[n]) if n in values else 0 for n in _KINDS], np.int64)
    raw = b"".join([sizes.tobytes(), *(values[n].astype(_KINDS[n]).tobytes() for n in _KINDS if n in values)])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The values of all packed rows, in the order of `_KINDS`."""
    found: list[list[np.ndarray]] = [[] for _ in _KINDS]
    for data in column.to_pylist():
        raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
        at = 8 * len(_KINDS)
        for own, kind, size in zip(found, _KINDS.values(), np.frombuffer(raw, np.int64, len(_KINDS)), strict=True):
            own.append(np.frombuffer(raw, kind, size, at))
            at += own[-1].nbytes
    return [np.concatenate(own) for own in found]


def _short_names(names: np.ndarray) -> np.ndarray:
    return (mix(names) >> np.uint64(32)).astype(np.uint32)


def _by_part(part: np.ndarray, pack: Callable[[int, int], bytes]) -> pa.RecordBatch:
    """One row for each part; `part` is sorted."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=np.iinfo(np.int64).max))
    rows = [pack(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_pydict({"part": part[cuts[:-1]], "segments": pa.array(rows, pa.binary())})


def _named_segments(length: int, groups: int) -> Callable:
    """The segments of (id, text) without their text, packed by group of names; starts are their places in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                inside = offsets[first : last + 1] - offsets[first]
                names, starts, _ = segments(data[offsets[first] : offsets[last]], inside, length)
                if not len(names):
                    continue
                row = np.searchsorted(inside, starts, "right") - 1
                places = np.arange(len(row)) - np.searchsorted(row, row)
                found.append((ids[first + row], _short_names(names), places.astype(np.int32)))
                size += int(inside[-1])
                if size >= PACKED_BYTES:
                    yield _names_by_group(found, groups)
                    found, size = [], 0
        if found:
            yield _names_by_group(found, groups)

    return run


def _names_by_group(found: list[tuple[np.ndarray, ...]], groups: int) -> pa.RecordBatch:
    """Documents, names and places of segments, packed by group.

    A name that several of these documents use is known to be shared. Its
    segments are spread over all groups, with a count of -1, and one witness
    with a count of 0 goes to the group of the name.
    """
    docs, names, starts = (np.concatenate(x) for x in zip(*found, strict=True))
    shared, witness = _shared_names(names, docs)
    group = np.concatenate([np.where(shared, _spread(docs), names), names[witness]]) % groups
    counts = np.concatenate([np.where(shared, -1, 1), np.zeros(len(witness), int)])
    docs, names, starts = (np.concatenate([x, x[witness]]) for x in (docs, names, starts))
    order = np.argsort(group, kind="stable")
    docs, names, starts, counts = (x[order] for x in (docs, names, starts, counts))
    return _by_part(
        group[order].astype(np.int64), lambda a, b: _packed(docs=docs[a:b], names=names[a:b], starts=starts[a:b], counts=counts[a:b])
    )


def _spread(docs: np.ndarray) -> np.ndarray:
    return _short_names(docs.astype(np.int64).view(np.uint64))


def _shared_names(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a name that two documents use, and one row for each such name."""
    order = np.argsort(names, kind="stable")
    first = np.flatnonzero(np.diff(names[order].astype(np.int64), prepend=-1))
    shared = np.zeros(len(names), bool)
    if not len(first):
        return shared, first
    several = np.minimum.reduceat(docs[order], first) != np.maximum.reduceat(docs[order], first)
    shared[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    return shared, order[first[several]]


def _shared_segments(table: pa.Table) -> pa.Table:
    """For each document of a group, the places of its segments whose names another document uses."""
    docs, names, starts, counts, _ = _unpacked(table.column("segments"))
    shared, _ = _shared_names(names, docs)
    kept = (counts < 0) | shared & (counts > 0)
    return _lists_of(docs[kept], starts[kept])


def _dealt_segments(length: int, groups: int) -> Callable:
    """The listed segments of (id, text, listed) with their text, packed by group of names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found, size = [], [], 0
        for batch in batches:
            ids, listed = batch.column(0), batch.column(2)
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                own, inside = listed.slice(first, last - first), offsets[first : last + 1] - offsets[first]
                places = own.flatten().to_numpy()
                if not len(places):
                    continue
                raw = data[offsets[first] : offsets[last]]
                names, starts, counts = segments(raw, inside, length)
                row = np.repeat(np.arange(last - first), pc.fill_null(pc.list_value_length(own), 0).to_numpy())
                place = np.searchsorted(starts, inside[row]) + places
                names, starts, counts = _short_names(names[place]), starts[place], counts[place]
                sums, shifts = running_sums(raw, EXACT)
                whole = mix((sums[starts + counts + length - 1] - sums[starts]) * shifts[starts])
                docs = ids.take(pa.array(first + row)).to_numpy()
                found.append((docs, names, starts + size, (starts - inside[row]).astype(np.int32), counts, whole))
                texts.append(raw)
                size += len(raw)
                if size >= PACKED_BYTES:
                    yield _texts_by_group(texts, found, length, groups)
                    texts, found, size = [], [], 0
        if found:
            yield _texts_by_group(texts, found, length, groups)

    return run


def _texts_by_group(texts: list[np.ndarray], found: list[tuple[np.ndarray, ...]], length: int, groups: int) -> pa.RecordBatch:
    """Segments with their text, packed by group.

    Of equal segments only that of the smallest id carries its text. Those of
    larger ids are known to be repeats and travel without it, with negative
    counts, to any group.
    """
    raw = np.concatenate(texts)
    docs, names, starts, begins, counts, whole = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((docs, whole))
    head = np.maximum.accumulate(np.where(np.diff(whole[order], prepend=~whole[order[0]]) != 0, np.arange(len(order)), 0))
    known = np.zeros(len(order), bool)
    known[order] = docs[order] > docs[order][head]
    group = np.where(known, _spread(docs), names) % groups
    order = np.argsort(group, kind="stable")
    sent, starts = np.where(known, 0, counts + length - 1)[order].astype(np.int32), starts[order].astype(np.int32)
    docs, begins, counts = docs[order], begins[order], np.where(known, -counts, counts)[order]
    return _by_part(
        group[order].astype(np.int64),
        lambda a, b: _packed(docs=docs[a:b], starts=begins[a:b], counts=counts[a:b], text=raw[_ragged(starts[a:b], sent[a:b])]),
    )


def _lists_of(docs: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row for each document, with the values of its rows one after the other."""
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], np.stack([c[order].astype(np.int32) for c in columns], axis=1)
    first = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1)) if len(docs) else np.zeros(0, int)
    bounds = np.append(first, len(docs)).astype(np.int32) * len(columns)
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.ravel(), pa.int32()))
    return pa.table({"id": pa.array(docs[first], pa.int64()), "found": lists})


def _repeated_spans(length: int) -> Callable:
    """The spans of bytes that strings of smaller ids cover, for one group of segments."""

    def run(table: pa.Table) -> pa.Table:
        docs, _, starts, counts, text = _unpacked(table.column("segments"))
        known = counts < 0
        found = [(docs[known], starts[known], starts[known] - counts[known] + length - 1)]
        docs, starts, counts = (x[~known] for x in (docs, starts, counts))
        if len(docs):
            sizes = counts + length - 1
            begin = (np.cumsum(sizes) - sizes).astype(np.int32)
            hashes = _string_hashes(text, length)[_ragged(begin, counts)]
            doc = np.repeat(docs, counts)
            order = np.argsort(hashes)
            run_start = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[0]]))
            least = np.minimum.reduceat(doc[order], run_start)
            repeated = np.zeros(len(doc) + 1, bool)
            repeated[order] = doc[order] > np.repeat(least, np.diff(np.append(run_start, len(order))))
            edge = np.zeros(len(doc) + 1, bool)
            edge[np.cumsum(counts) - counts] = True
            before = np.concatenate(([False], repeated[:-1]))
            opens = np.flatnonzero(repeated & (~before | edge))
            closes = np.flatnonzero(before & (~repeated | edge))
            segment = np.searchsorted(np.cumsum(counts), opens, "right")
            begins = opens - (np.cumsum(counts) - counts)[segment] + starts[segment]
            found.append((docs[segment], begins, begins + (closes - opens) + length - 1))
        return _lists_of(*(np.concatenate(x) for x in zip(*found, strict=True)))

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        removed, runs, kept = [], [], []
        for i, spans in enumerate(batch.column("found")):
            text = data[offsets[i] : offsets[i + 1]]
            depth = np.zeros(len(text) + 1, np.int32)
            if spans.is_valid:
                both = np.minimum(spans.values.to_numpy(), len(text))
                np.add.at(depth, both[::2], 1)
                np.add.at(depth, both[1::2], -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]).sum()))
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch.column("id"),
                "n_bytes": np.diff(offsets),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The rows of (id, text) without the bytes that smaller ids have in strings of `length` or more.

    Texts are compared as UTF-8 bytes, as they came in; a string that repeats
    only inside its own document stays. Returns id, n_bytes, n_removed, n_spans
    (unbroken runs of removed bytes) and kept, the remaining bytes, which may
    begin or end inside a character. Null texts count as empty. Rows that
    repeat an id count as copies of one document. Rows with a null id stay
    whole and do not count as earlier documents.
    """
    docs = docs.select(F.col("id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    packed, lists = "part long, segments binary", "id long, found array<int>"

    def with_found(found: DataFrame) -> DataFrame:
        by_id = found.groupBy("id").agg(F.flatten(F.collect_list("found")).alias("found"))
        return docs.join(by_id, "id", "left").select("id", "text", "found")

    named = docs.where("id is not null").mapInArrow(_named_segments(length, groups), packed)
    shared = with_found(named.groupBy("part").applyInArrow(_shared_segments, lists))
    dealt = shared.mapInArrow(_dealt_segments(length, groups), packed)
    repeated = with_found(dealt.groupBy("part").applyInArrow(_repeated_spans(length), lists))
    return repeated.mapInArrow(_without, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
