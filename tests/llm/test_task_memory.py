"""What a task holds at once stays small, however many words come together."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from hostlens.llm import alignment, pieces
from hostlens.llm.alignment import Aligner
from hostlens.llm.repeats import _named_segments
from hostlens.llm.tables import in_small_batches
from hostlens.llm.words import word_blocks


def test_hashing_words_takes_little_memory():
    texts = pa.array(["some words of a made-up text " * 100] * 3000)
    tracemalloc.start()
    rows = sum(len(block.bounds) - 1 for block in word_blocks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 3000
    assert peak < 60 << 20


def test_texts_are_encoded_in_small_parts(monkeypatch):
    sizes = []

    def encode(table, words, raw, offsets, unigram):
        sizes.append(len(raw))
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)

    monkeypatch.setattr(pieces, "_encode_block", encode)
    texts = pa.RecordBatch.from_pydict({"text": pa.array(["some words of a made-up text " * 100] * 1000)})
    assert sum(len(part) for part in pieces._encode(SimpleNamespace(value=None), False)([texts])) == 1000
    assert sum(sizes) > 2_900_000
    assert max(sizes) < 300_000


def test_tokenizers_get_words_in_parts(monkeypatch):
    encoded = []
    monkeypatch.setattr(Aligner, "_encode", lambda self, words: encoded.append(len(words)), raising=False)
    aligner = Aligner.__new__(Aligner)
    aligner.known, aligner.characters = {}, 0
    # Made-up words.
    aligner.learn([[f" word{k}" for k in range(25_000)]])
    assert sum(encoded) == 25_000
    assert max(encoded) <= 10_000


def test_words_that_texts_share_are_encoded_once(monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_CHARACTERS", 500)
    encoded = []

    def encode(self, words):
        encoded.extend(words)
        self.known.update(dict.fromkeys(words))

    monkeypatch.setattr(Aligner, "_encode", encode)
    aligner = Aligner.__new__(Aligner)
    aligner.known, aligner.characters = {}, 0
    # Made-up words: one in every text, the others in one each.
    for text in range(20):
        aligner.learn([[" common", *(f" word{text}x{k}" for k in range(30))]])
    assert encoded.count(" common") == 1
    assert len(aligner.known) < 100


def test_jobs_over_texts_use_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def batch_sizes(docs):
        def run(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

        return [row.n for row in docs.mapInArrow(run, "n long").collect()]

    sizes = in_small_batches(batch_sizes)(spark.range(5000, numPartitions=1))
    assert sum(sizes) == 5000
    assert max(sizes) <= 1000
    assert spark.conf.get(key) == before


def test_a_task_packs_segments_once_for_each_group():
    # Made-up words.
    texts = [" ".join(f"{k * 7919 % 100_003:x}" for k in range(at, at + 3000)) for at in range(0, 600_000, 3000)]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    parts = [part for packed in _named_segments(50, 64)(iter([batch])) for part in packed["part"].to_pylist()]
    assert sorted(parts) == list(range(64))
