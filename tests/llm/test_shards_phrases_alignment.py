"""Sharding, phrase mining and token alignment, compared with plain versions over small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.llm import alignment, phrases
from hostlens.llm.alignment import aligned_tokens, shared_ends, with_link_counts
from hostlens.llm.phrases import collocations
from hostlens.llm.shards import exchange_table, marked_drawn, uniform_shards

ODD = [None, "", " ", "  a  b ", "é\n\n x\t y", "a▁b", "Ünï 中文 🙂  z", "<|endoftext|> <s>", "it's \x1c odd᠎  　 end \n "]


def test_drawn_numbers_follow_the_hypergeometric_law():
    draw, tries = random.Random(1), 20_000
    for marked, others, drawn in [(5, 7, 4), (30, 10, 35), (3, 40, 20)]:
        seen = Counter(marked_drawn(draw, marked, others, drawn) for _ in range(tries))
        for k in range(min(marked, drawn) + 1):
            share = math.comb(marked, k) * math.comb(others, drawn - k) / math.comb(marked + others, drawn) if drawn >= k else 0
            assert abs(seen[k] / tries - share) < 5 * math.sqrt(share / tries) + 1e-3


def test_exchange_table_has_the_wanted_sums():
    table = exchange_table(random.Random(2), [0, 10**12, 3, 7], [5 * 10**11 + 5, 5 * 10**11 + 5, 0])
    assert [sum(row) for row in table] == [0, 10**12, 3, 7]
    assert [sum(column) for column in zip(*table, strict=True)] == [5 * 10**11 + 5, 5 * 10**11 + 5, 0]


@pytest.mark.parametrize("rows", [0, 3, 1000])
def test_shards_are_even_and_slots_gapless(spark, monkeypatch, rows):
    monkeypatch.setattr("hostlens.llm.shards.ROWS_PER_TASK", 20)
    texts = [(None if k % 3 else k, "same", 5) for k in range(rows)]
    given = spark.createDataFrame(texts, "id long, text string, Shard int").repartition(5)
    got = uniform_shards(given, shards=7).collect()
    assert Counter((r.id, r.text) for r in got) == Counter(t[:2] for t in texts)
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == rows


def test_shards_mix_neighbours(spark):
    got = uniform_shards(spark.range(8000, numPartitions=4), shards=4)
    mixed = got.groupBy("shard").agg(F.avg("id").alias("mean"), F.corr("id", "slot").alias("order")).collect()
    # A mean of 2000 of the 8000 numbers has a standard deviation of about 45.
    assert all(abs(r["mean"] - 4000) < 250 and abs(r["order"]) < 0.12 for r in mixed)


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= least}
        inside = defaultdict(int)
        for p, n in frequent.items():
            for size in range(1, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], n)
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and inside[p] < a:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("part_rows", [8_000_000, 7])
def test_collocations_are_those_of_plain_counting(spark, monkeypatch, part_rows):
    monkeypatch.setattr(phrases, "PART_ROWS", part_rows)
    draw = random.Random(4)
    words = ["New", "york", "city", "of", "the", "é", "中文", "a", "b", "state"]
    made = lambda n: "".join(draw.choices(words, range(1, 11))[0] + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(n))
    rows = [(draw.choice(["en", "de", None, ""]), made(draw.randrange(120))) for _ in range(120)]
    rows += [("en", "new york city hall of fame " * 30), ("en", None), (None, ""), ("de", " . ,\n")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    got = sorted(tuple(r) for r in collocations(table, least=12, top=40).collect())
    assert got and got == plain_collocations(rows, 12, 40)


def test_no_collocations_without_frequent_phrases(spark):
    table = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert collocations(table).collect() == []
    assert collocations(table.limit(0)).collect() == []
    assert collocations(table, least=1).count() == 1


def plain_alignment(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = alignment.shown_bytes()
    whole = (" " + (text or "")).encode()
    ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
    spelled_a = [bytes(shown[c] for c in a.id_to_token(i)) for i in ids_a]
    pieces = [b.id_to_piece(i) for i in ids_b]
    spelled_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces, strict=True)]
    if not text or b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
        return 0, 0, "", []
    ends = [[sum(map(len, s[: k + 1])) for k in range(len(s))] for s in (spelled_a, spelled_b)]
    groups, links, at = [], [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        new = [e.index(cut) + 1 for e in ends]
        groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((ids_a, ids_b), at, new, strict=True)))
        links.append((ids_a[new[0] - 1], ids_b[new[1] - 1]))
        at = new
    return len(ids_a), len(ids_b), ";".join(groups), links


@pytest.mark.parametrize("part_pairs", [4_000_000, 40])
def test_alignment_is_that_of_whole_texts(spark, monkeypatch, part_pairs):
    monkeypatch.setattr(alignment, "PART_PAIRS", part_pairs)
    draw = random.Random(5)
    parts = ["don't", " ", "  ", "\n", "word", " the", "Ärger", "中文", "\t", "1234", "...", "🙂", "　", " a", "x" * 40, "\x85", "\xa0"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(150)] + ["long words " * 3000]
    folder = os.environ["TOKENIZER_DIR"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = aligned_tokens(table, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    got = {r.id: r for r in with_link_counts(rows).collect()}
    expected = [plain_alignment(t) for t in texts]
    counts = Counter(link for _, _, _, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for k, (n_a, n_b, groups, links) in enumerate(expected):
        row = got[k]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), repr(texts[k])
        assert row.links == [a << 32 | b for a, b in links]
    for k, (*_, links) in enumerate(expected):
        row = got[k]
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_shared_ends_are_those_of_both_sequences():
    found = shared_ends(np.array([3, 1, 2, 4]), np.array([1, 2, 3, 2, 2]))
    assert [x.tolist() for x in found] == [[1, 3, 4], [2, 3, 5], [3, 6, 10]]
