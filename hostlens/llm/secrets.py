"""Finding secrets in texts with an inverted index of trigrams.

What must stand in any match of a rule, its mandatory trigrams, is read off
the rule's parsed pattern as a list of alternatives. The index lists the texts in
which each of these trigrams occurs; lists are intersected within an
alternative and united over the alternatives, and only what remains is matched
against the pattern. Rules without mandatory trigrams are matched everywhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `secret` has `least` or more characters."""

    kind: str
    pattern: str
    least: int
    secret: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        secret=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)


#: Beyond so many alternatives, a part of a pattern is not used for the index.
MOST_ALTERNATIVES = 64
#: What is known of a part of a pattern: all texts that it can match, if these are few, and a trigram query.
Known = tuple[set[str] | None, set[frozenset[str]]]
#: The query that every text satisfies.
ANYTHING = {frozenset()}


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams that must all be in a text with a match.

    Empty if nothing is certain; so also for patterns that Python reads
    differently from Spark or not at all.
    """
    if re.search(r"\(\?[a-z]*[uUx]|\\[0-9]", pattern):
        return []
    try:
        words, query = _sequence(_parser.parse(pattern))
    except (re.error, OverflowError, RecursionError):
        return []
    return sorted(sorted(a) for a in query) if query != ANYTHING else []


def _one_of(words: set[str]) -> set[frozenset[str]]:
    return _either([{frozenset(w[i : i + 3] for i in range(len(w) - 2))} for w in words])


def _either(queries: list[set[frozenset[str]]]) -> set[frozenset[str]]:
    every = set().union(*queries)
    every = {a for a in every if not any(b < a for b in every)}
    return every if len(every) <= MOST_ALTERNATIVES else ANYTHING


def _both(one: set[frozenset[str]], two: set[frozenset[str]]) -> set[frozenset[str]]:
    if len(one) * len(two) > MOST_ALTERNATIVES:
        return one
    return _either([{a | b for a in one for b in two}])


def _sequence(parts) -> Known:
    words, query, whole = {""}, ANYTHING, True
    for kind, value in parts:
        own, needed = _part(str(kind), value)
        query = _both(query, needed)
        if own is not None and len(words) * len(own) <= MOST_ALTERNATIVES:
            words = {a + b for a in words for b in own}
        else:
            query, words, whole = _both(query, _one_of(words)), own or {""}, False
    return words if whole else None, _both(query, _one_of(words))


def _part(kind: str, value) -> Known:
    """What is known of one element of a parsed pattern; nothing, if it isn't listed here."""
    if kind == "LITERAL" and 32 <= value < 127:
        return {chr(value).lower()}, ANYTHING
    if kind == "IN":
        if ("LITERAL", ord("[")) in [(str(k), v) for k, v in value]:
            raise re.error("a set inside a set")
        options = [_part(str(k), v)[0] for k, v in value]
        return (set().union(*options) if None not in options else None), ANYTHING
    if kind in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, ANYTHING
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind == "ATOMIC_GROUP":
        return _sequence(value)
    if kind == "BRANCH":
        options = [_sequence(option) for option in value[1]]
        words = [own for own, _ in options]
        return (set().union(*words) if None not in words else None), _either([needed for _, needed in options])
    if kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, inside = value
        own, needed = _sequence(inside)
        if most == 1 and own is not None:
            return (own if least else own | {""}), (needed if least else ANYTHING)
        return None, (needed if least else ANYTHING)
    return None, ANYTHING


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings (trigram, row_key) of the given trigrams, in either case, over (row_key, text)."""
    lowered = F.lower("text")
    found = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(lowered, t))
    return texts.select("row_key", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each row_key in the index, the kinds of the rules whose trigram queries it satisfies."""
    lists = index.groupBy("row_key").agg(F.collect_set("trigram").alias("has"))

    def satisfied(rule: Rule) -> Column:
        every = [F.size(F.array_except(F.array(*map(F.lit, a)), "has")) == 0 for a in trigram_query(rule.pattern)]
        return F.when(reduce(lambda x, y: x | y, every), F.lit(rule.kind))

    kinds = F.array_compact(F.array(*[satisfied(r) for r in rules]))
    return lists.select("row_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Start, end and kind of the rule's matches in the column text, in characters.

    The text is split at the matches: the pieces between them and the matches
    themselves, laid end to end, give the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    secrets = F.regexp_extract_all("text", pattern, F.lit(rule.secret))
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    sizes = F.zip_with(gaps, F.transform(matches, F.length), lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    sizes = F.zip_with(
        F.slice(sizes, 1, F.size(matches)),
        F.transform(secrets, F.length),
        lambda s, n: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), (n >= rule.least).alias("counts")),
    )
    span_type = "array<struct<start:int,rank:int,end:int,kind:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span_type).alias("spans"))

    def step(state: Column, s: Column) -> Column:
        begin = state["at"] + s["gap"]
        end = begin + s["size"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        new = F.when(s["counts"], F.array(span)).otherwise(F.array().cast(span_type))
        return F.struct(end.alias("at"), F.concat(state["spans"], new).alias("spans"))

    return F.aggregate(sizes, start, step, lambda state: state["spans"])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in each row of (id, text): columns id and spans, one row for each input row.

    `spans` is an array of (start, rank, end, kind) in order of start and rule;
    start and end count characters, the end is exclusive. Matches of one rule
    do not overlap, those of different rules may. Null and empty texts have no
    spans. Repeated rows and ids are each answered for themselves.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    trigrams = sorted({t for r in indexed for a in trigram_query(r.pattern) for t in a})
    texts = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("id", "text"))
    found = texts.withColumn("kinds", F.array().cast("array<string>"))
    if indexed:
        found = texts.join(candidates(trigram_index(texts, trigrams), indexed), "row_key", "left")
    spans = []
    for order, rule in enumerate(rules):
        wanted = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if rule in indexed else F.lit(True)
        wanted = wanted & F.rlike("text", F.lit(rule.pattern))
        spans.append(F.when(wanted, _spans(rule, order)))
    every = F.flatten(F.array_compact(F.array(*spans)))
    return found.select("id", F.array_sort(every).alias("spans"))
