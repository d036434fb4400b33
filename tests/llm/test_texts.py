"""Operators on texts, compared with plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from hostlens.llm import quality, set_join
from hostlens.llm.lines import without_repeated_chunks
from hostlens.llm.pieces import decoded, encoded, encoded_and_decoded
from hostlens.llm.quality import fit_quality, scored
from hostlens.llm.repeats import without_repeats
from hostlens.llm.secrets import Rule, secret_spans, trigram_query
from hostlens.llm.set_join import near_copies
from hostlens.llm.tiling import benchmark_leaks

WORDS = [a + b for a in "ba ke li mo nu pa re si to vu".split() for b in "lan mer nis tor dek pol rum fas gil hob".split()]
ODD = [None, "", "   \t\n", "é", "ab", "a▁b  c", "Ünï 中文 🙂"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def word_sets(texts, size):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def groups_of_all_pairs(sets, percent):
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                new, old = sorted((group[a], group[b]))
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_near_copies_find_the_groups_of_all_pairs(spark, size, percent):
    draw = random.Random(size)
    texts = [*ODD, "x y", "X  Y"]
    common = prose(999, 30)
    for k in range(30):
        words = prose(k, draw.choice([6, 40, 200])).split()
        texts.append(" ".join(words))
        for _ in range(k % 4 * 6):
            changed = list(words)
            for _ in range(draw.randrange(1 + len(words) // 40)):
                changed[draw.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
        texts.append(common + " " + prose(k + 100, 60))
    # Many texts share 50 to 84 % of their words, some of these more.
    texts += [common * 4 + " " + prose(k + 200, draw.choice([12, 23, 40, 90])) for k in range(60)]
    sets = word_sets(texts, size)
    group = groups_of_all_pairs(sets, percent)
    found = near_copies(table(spark, texts), size, percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(found) == len(texts)


def test_many_near_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    draw = random.Random(5)
    base, texts = prose(7, 150).split(), []
    for k in range(400):
        changed = list(base)
        for _ in range(draw.choice([0, 1, 1, 2, 3, 5, 7])):
            at = draw.randrange(len(changed))
            changed[at : at + 1] = draw.choice([[], [f"new{k}"], [changed[at], f"added{k}"]])
        texts.append(" ".join(changed))
    compared, compare = [], set_join.verified
    monkeypatch.setattr(set_join, "verified", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    found = near_copies(table(spark, texts), 4, 85).collect()
    group = groups_of_all_pairs(word_sets(texts, 4), 85)
    assert len(set(group)) > 20
    assert {r.id: r.component_id for r in found} == dict(enumerate(group))
    assert sum(compared) < 5 * len(texts)


def test_changes_that_most_copies_share_are_looked_up_last(spark):
    # Made-up copies: 30 tokens differ from the centre in all of them, and each two have one more in common.
    rows = [(k, 999, 300, 300, 16, False, 3, 3, [*range(30), 100 + k // 2]) for k in range(40)]
    known = "id long, centre long, n long, n_centre long, lacking long, similar boolean, short int, long int, tokens array<long>"
    groups = spark.createDataFrame([], "id long, component_id long")
    found = set_join._first_differing(spark.createDataFrame(rows, known), groups).collect()
    assert len(found) == 3 * len(rows)
    assert {r.held for r in found if r.place == 0} == {2}


def test_common_words_are_counted_in_few_tasks(spark):
    texts = table(spark, [prose(k % 5, 40) for k in range(800)]).repartition(200)
    assert set_join.token_counts(texts, 5).rdd.getNumPartitions() <= set_join.COUNTING_TASKS * spark.sparkContext.defaultParallelism


def test_near_copies_of_no_rows(spark):
    assert near_copies(table(spark, ["a"]).where("id < 0")).count() == 0


def test_repeats_are_the_bytes_of_strings_that_smaller_ids_have(spark):
    shared = prose(1, 20)
    texts = [*ODD, shared, "x" * 120, prose(2, 9) + shared[7:90], shared + shared, "x" * 49, "x" * 50, prose(3, 5) + "x" * 60 + shared[:49]]
    seen, expected = set(), {}
    for id_, text in enumerate(texts):
        raw = (text or "").encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = [any(strings[j] in seen for j in range(max(0, i - 49), min(i + 1, len(strings)))) for i in range(len(raw))]
        kept = bytes(b for b, out in zip(raw, gone, strict=True) if not out)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected[id_] = (len(raw), sum(gone), runs, kept)
        seen.update(strings)
    found = without_repeats(table(spark, texts)).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


# The secrets in these texts are made up for the test.
SECRETS = [
    "Password = 'abcdefgh' and TOKEN:short, api_key=\"0123456789abcdef0123456789abcdef\"",
    "🙂 AKIAABCDEFGHIJKL0 AKIASHORT " + "0f" * 20,
    "secretsecret=verylongvalue token==x passwd:12345678",
]


def test_secrets_are_the_matches_of_the_patterns(spark):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    texts = [*ODD, *SECRETS]
    expected = {}
    for id_, text in enumerate(texts):
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        expected[id_] = sorted(spans)
    found = {r.id: [tuple(s) for s in r.spans] for r in secret_spans(table(spark, texts)).collect()}
    assert found == expected


def test_a_rule_without_trigrams_is_matched_everywhere(spark):
    rule = Rule("digits", "[0-9]{4,}", least=4)
    found = secret_spans(table(spark, ["12 3456", None]), (rule,)).collect()
    assert {r.id: [(s.start, s.end) for s in r.spans] for r in found} == {0: [(3, 7)], 1: []}


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("colou?r=[0-9]{4,}", 2),
        ("secret=|token=[a-z]+", 2),
        ("keyx*=", 1),
        ("(foo|bar)?baz=", 1),
        ("(?i:Pass)[a[b]]word", 0),
        (r"\bab[cd]\b", 2),
        ("ab", 0),
        (r"\p{Lu}secret", 0),
        ("(?x) a b c", 0),
        ("(abc|de)+fgh", 1),
    ],
)
def test_number_of_alternatives_in_trigram_queries(pattern, trigrams):
    assert len(trigram_query(pattern)) == trigrams


def test_texts_with_a_match_satisfy_the_trigram_query():
    draw = random.Random(4)

    def made(depth: int) -> tuple[str, str]:
        """A random pattern, and a text that it matches."""
        kind = draw.randrange(7 if depth else 2)
        if kind < 2:
            word = "".join(draw.choice("abcK=") for _ in range(draw.randrange(1, 5)))
            return word, word
        (one, text), (two, other) = made(depth - 1), made(depth - 1)
        return {
            2: (one + two, text + other),
            3: (f"({one}|{two})", draw.choice([text, other])),
            4: (f"({one})?{two}", draw.choice(["", text]) + other),
            5: (f"(?:{one})*{two}", text * draw.randrange(3) + other),
            6: (f"{one}[a-c]{{1,2}}(?i:{two})", text + "b" + other.swapcase()),
        }[kind]

    certain = 0
    for _ in range(3000):
        pattern, text = made(3)
        assert re.search(pattern, text)
        query = trigram_query(pattern)
        certain += bool(query)
        assert not query or any(all(t in text.lower() for t in a) for a in query), pattern
    assert certain > 1000


def test_secrets_of_rules_with_optional_parts(spark):
    rules = (Rule("colour", "colou?r=[0-9]{4,}", least=4), Rule("either", "secret=|token=[a-z]+", least=1))
    texts = ["color=12345", "a colour=1234 secret=", "TOKEN=a", "token=a", "color=1", "token=a"]
    found = {r.id: [(s.kind, s.start) for s in r.spans] for r in secret_spans(table(spark, texts), rules).collect()}
    assert found == {0: [("colour", 0)], 1: [("colour", 2), ("either", 14)], 2: [], 3: [("either", 0)], 4: [], 5: [("either", 0)]}


def test_passages_of_lines_go_wherever_they_stand(spark):
    passage = [prose(k, 8) for k in range(40)]
    texts = ["\n".join(passage), "\n".join([prose(90, 8), *passage, prose(91, 8)]), passage[0], None, "", "\n\n"]
    docs = table(spark, texts).selectExpr("id", "text", "id * 2 as removed_lines", "'x' as place")
    found = {r.id: r for r in without_repeated_chunks(docs).collect()}
    assert found[0].text == texts[0]
    left = found[1].text.split("\n")
    assert left[0] == prose(90, 8) and left[-1] == prose(91, 8)
    assert found[1].removed_lines == 42 - len(left) >= 30
    assert [found[i].text for i in (2, 3, 4, 5)] == [passage[0], "", "", "\n\n"]
    assert found[1].place == "x"


def test_short_passages_and_whole_copies_go(spark):
    """Every line in a pair of lines, or with over 50 words, that stands earlier goes; other lines stay."""
    draw = random.Random(8)
    pool = [prose(k, draw.choice([1, 6, 51])) for k in range(40)]
    texts = [*ODD, prose(70, 51), prose(71, 50), "\n \n" + pool[0] + "\n\n" + pool[1]]
    for k in range(60):
        at = draw.randrange(38)
        texts.append("\n".join([prose(100 + k, 5), *pool[at : at + draw.randrange(1, 4)], prose(200 + k, 5)]))
    texts += [*texts, "same\nsame\nsame\nsame"]
    seen, expected = set(), {}
    for id_, text in enumerate(texts):
        lines = (text or "").split("\n")
        solid = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for n, i in enumerate(solid):
            passages = [solid[n : n + 2]] if n + 1 < len(solid) else []
            passages += [[i]] if len(lines[i].split()) > 50 else []
            for places in passages:
                passage = tuple(lines[j] for j in places)
                gone.update(places if passage in seen else ())
                seen.add(passage)
        expected[id_] = [lines[i] for i in solid if i not in gone]
    found = {r.id: r for r in without_repeated_chunks(table(spark, texts)).collect()}
    assert {i: [line for line in r.text.split("\n") if line.strip()] for i, r in found.items()} == expected
    copies = [i for i in range(len(texts) // 2, len(texts) - 1) if "\n" in (texts[i] or "").strip()]
    assert len(copies) == 61
    assert all(found[i].text == "" and found[i].removed_lines == texts[i].count("\n") + 1 for i in copies)


def test_whole_copies_leave_the_pipeline_with_their_lines(spark):
    one, two = prose(1, 60), "\n".join(prose(k, 7) for k in range(2, 9))
    texts = [one, two, "short line", "\n" + two + "\n\n", one, two, "short line", two + "\nand more"]
    docs = table(spark, texts).selectExpr("id as doc_id", "text", "length(text) as n_chars")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()}
    assert left == {0: one, 1: two, 2: "short line", 6: "short line", 7: "and more"}


def test_reordered_benchmark_passages_are_found(spark):
    first, second, third = (prose(k, 12) for k in (1, 2, 3))
    items = spark.createDataFrame([(7, f"{first} {second} {third}"), (8, None), (9, "too short")], "item_id long, text string")
    texts = [f"{prose(5, 50)} {third} {prose(6, 3)} {first.upper()} {second}", f"{first} {prose(7, 40)}", "too short", None, ""]
    found = benchmark_leaks(table(spark, texts), items).collect()
    assert [(r.id, r.item_id, r.item_words, r.covered_words) for r in found] == [(0, 7, 36, 36)]
    assert benchmark_leaks(table(spark, texts), items.where("item_id < 0")).count() == 0


def test_token_ids_are_those_of_the_model(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, prose(1, 300), "a" * 3000, "  two  spaces\n\nand\tlines ", "中文" * 500, hashlib.sha256(b"x").hexdigest()]
    docs = table(spark, texts).selectExpr("id", "text", "'old' as token_ids")
    ids = encoded(docs, path)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.id: r.token_ids for r in ids.collect()} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    restored = {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert {r.id: r.decoded for r in decoded(ids, path).collect()} == restored
    assert {r.id: r.decoded for r in encoded_and_decoded(docs, path).collect()} == restored


def test_bad_texts_score_worse_than_good_ones(spark):
    draw = random.Random(3)
    good = [prose(k, 60) + "." for k in range(300)]
    # Insults and broken text are made up for the test.
    bad = [f"you stupid {prose(k, 5)} pathetic loser idiot {prose(k + 1, 5)}" for k in range(60)]
    bad += ["".join(draw.choice("#$%&*@~^ x") for _ in range(200)) for _ in range(60)]
    docs = table(spark, [*good, *bad, None, ""])
    found = {r.id: r.badness for r in scored(docs, fit_quality(docs.where("id % 2 = 0"))).collect()}
    assert len(found) == 422
    assert sum(found[i] > 0.25 for i in range(1, 300, 2)) <= 2
    assert sum(found[i] > 0.25 for i in range(301, 420, 2)) >= 57


def test_repeated_texts_keep_their_share_of_the_fitting_sample(spark, monkeypatch):
    fitted, fit_scorer = [], quality.fit_scorer

    def fit(rows, features, target, copies):
        fitted.append((target, copies))
        return fit_scorer(rows, features, target, copies)

    monkeypatch.setattr(quality, "FIT_DOCUMENTS", 300)
    monkeypatch.setattr(quality, "fit_scorer", fit)
    fit_quality(table(spark, [*[None] * 1000, *["the same text"] * 1000, *(prose(k, 9) for k in range(1000))]))
    target, copies = fitted[0]
    assert len(target) <= 150
    assert 250 <= copies.sum() <= 350
    assert sorted(copies)[-2] in (100, 101) and sorted(copies)[-1] in (100, 101)
