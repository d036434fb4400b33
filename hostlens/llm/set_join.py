"""Linking documents whose sets of word shingles are nearly equal.

Two sets with a Jaccard similarity of t or more differ in few tokens, so the
beginnings of both, in one global order from rare to common tokens, must agree
in some. Rare tokens of these beginnings are indexed one by one. Frequent ones, such as
those of a licence line, would gather too many documents; they are dealt into
classes, and pairs of tokens of one class are indexed instead. The beginnings
are made longer by as many tokens as the pairs need for the same guarantee, so
similar sets have a known number of tokens in common there. Tokens that a set
has for itself bound the size of the sets that can still be similar to it. Only
what shares an index entry and keeps to these numbers is then compared by its
whole text.

Many near copies of one text would still all meet in its entries. So sets that
share a large entry are described by how they differ from one of them, their
centre. Two sets that are not both similar to the centre are only similar if
they differ from it in the same tokens, and these are indexed in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.components import connected
from hostlens.llm.tables import in_small_batches, sized, staged
from hostlens.llm.words import mix, shingles, word_blocks

#: A token in the beginnings of more sets than this is frequent.
RARE_SETS = 16
#: To order tokens by how common they are, they are counted in 2**20 groups by hash (4 MB).
COUNT_BITS = 20
#: So many tasks for each core count them.
COUNTING_TASKS = 4


def allowed_misses(n: int, percent: int) -> int:
    """How many tokens of a set of n may be missing from a set of that similarity."""
    return n - -(-percent * n // 100)


def classes_at(level: int, percent: int) -> int:
    """The number of classes (a power of two) for sets of 2**level to 2**(level+1) - 1 tokens."""
    return 1 << max(0, (allowed_misses(1 << level, percent)).bit_length() - 1)


def levels_of(n: int, percent: int) -> list[int]:
    """The levels at which a set is indexed: its own, and the next if a similar set may be there."""
    own = n.bit_length() - 1
    return [own] if percent * (2 << own) > 100 * n else [own, own + 1]


def indexed_tokens(n: int, percent: int) -> int:
    """How long a beginning must be: one more than may be missing, and one for each class."""
    return min(n, allowed_misses(n, percent) + 1 + max(classes_at(k, percent) for k in levels_of(n, percent)))


def common_tokens(n: int, percent: int) -> int:
    """How many tokens the beginnings of a set of n and of a similar, larger set have in common at least."""
    return indexed_tokens(n, percent) - allowed_misses(n, percent)


def _count_tokens(size: int) -> Callable:
    """How often tokens of each hash group occur in a task, if they stand out from the average group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                # The few shingles that reach from one text into the next make no difference.
                groups = shingles(block.hashes, size) >> np.uint64(64 - COUNT_BITS)
                counts += np.bincount(groups.astype(np.int64), minlength=len(counts))
        common = np.flatnonzero(counts > 1 + 4 * counts.mean())
        yield pa.RecordBatch.from_pydict({"token_group": pa.array(common, pa.int32()), "n": pa.array(counts[common], pa.int64())})

    return run


def token_counts(texts: DataFrame, size: int) -> DataFrame:
    """How often common tokens occur, by task and hash group.

    A few large tasks see best what is common, and what they return doesn't
    grow with the number of files.
    """
    tasks = COUNTING_TASKS * texts.sparkSession.sparkContext.defaultParallelism
    return texts.select("text").coalesce(tasks).mapInArrow(_count_tokens(size), "token_group int, n long")


def common_groups(texts: DataFrame, size: int) -> np.ndarray:
    """For each hash group of tokens, about how often these occur in all texts; 0 for all that aren't common.

    Any order of tokens that all tasks share gives the same links. With common
    ones last, a passage that many texts share stays out of their beginnings
    unless it makes up most of them.
    """
    counted = token_counts(texts, size).groupBy("token_group").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int32)
    counts[counted["token_group"].to_numpy()] = np.minimum(counted["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted by hash."""
    for block in word_blocks(column):
        for _, words in block.rows():
            yield np.unique(shingles(words, size))


def _beginnings(size: int, percent: int, common) -> Callable:
    """For each row (id, text): the set's size, digest and beginning, and how much of that others must share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, parts = [], [], []
            for tokens in _sets(batch.column(1), size):
                both = (tokens.sum(dtype=np.uint64), mix(tokens ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64))
                sizes.append(len(tokens))
                digests.append("%016x%016x" % tuple(map(int, both)))
                tokens = tokens[np.argsort(common.value[tokens >> np.uint64(64 - COUNT_BITS)], kind="stable")]
                parts.append(tokens[: indexed_tokens(len(tokens), percent) if len(tokens) else 0].copy().view(np.int64))
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0),
                    "n": pa.array(sizes, pa.int64()),
                    "common": pa.array([common_tokens(n, percent) if n else 0 for n in sizes], pa.int32()),
                    "common_with_any": pa.array([common_tokens(-(-percent * n // 100), percent) if n else 0 for n in sizes], pa.int32()),
                    "digest": pa.array(digests, pa.string()),
                    "tokens": pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *parts])),
                }
            )

    return run


def _met_by_several(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value of `column` others have too, with their number in a column sets."""
    return rows.withColumn("sets", F.count("*").over(Window.partitionBy(column))).where("sets > 1")


def comparable_sets(beginnings: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """The sets whose beginning has enough tokens that occur elsewhere, with the frequent ones among these.

    Two sets with a frequent token in common both have all their tokens before
    it in their beginnings. Those of a set that no other beginning holds are
    then missing from the other set, so this may have at most `largest` tokens.
    """
    frequent = F.col("sets") > RARE_SETS
    own = shared.groupBy("id").agg(
        F.count("*").alias("met"),
        F.sort_array(F.collect_list(F.when(frequent, F.col("token")))).alias("frequent"),
        F.min(F.when(frequent, F.col("place"))).alias("first"),
        F.collect_list(F.when(~frequent, F.col("place"))).alias("rare"),
    )
    alone = F.col("first") - F.size(F.filter("rare", lambda place: place < F.col("first")))
    largest = F.floor((100 * (F.col("n") - alone) - percent * alone) / percent)
    comparable = beginnings.select("id", "n", "common", "common_with_any").join(own, "id").where("met >= common_with_any")
    return comparable.select("id", "n", "common", "common_with_any", "frequent", largest.alias("largest"))


def index_entries(shared: DataFrame, comparable: DataFrame, percent: int) -> DataFrame:
    """Columns entry, id, n, largest and sets (how many the entry has): rare tokens (n is 0), and pairs of frequent tokens of one class."""
    rare = shared.where(F.col("sets") <= RARE_SETS).join(comparable.select("id"), "id", "left_semi")
    rare = rare.select(F.col("token").alias("entry"), "id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("largest"))
    # With fewer frequent tokens than similar sets have in common, a rare one is among those in common.
    by_pairs = comparable.where(F.size("frequent") >= F.greatest("common_with_any", F.lit(2)))
    by_pairs = by_pairs.where(100 * F.col("largest") >= percent * F.col("n"))
    pairs = by_pairs.select("id", "n", "frequent", "largest").mapInPandas(_class_pairs(percent), "entry long, id long, n long, largest long")
    return _met_by_several(rare.unionByName(pairs), "entry")


def _class_pairs(percent: int) -> Callable:
    def run(frames):
        import pandas as pd

        for frame in frames:
            entries, rows = [], []
            for row, (n, tokens) in enumerate(zip(frame["n"], frame["frequent"], strict=True)):
                tokens = np.asarray(tokens, np.int64).view(np.uint64)
                for level in levels_of(int(n), percent):
                    of = mix(tokens) & np.uint64(classes_at(level, percent) - 1)
                    order = np.argsort(of, kind="stable")
                    of, inside = of[order], tokens[order]
                    for step in range(1, len(inside)):
                        same = of[step:] == of[:-step]
                        if not same.any():
                            break
                        made = mix(inside[:-step][same] * np.uint64(3) + mix(inside[step:][same] + np.uint64(level)))
                        entries.append(made.view(np.int64))
                        rows.append(np.full(len(made), row))
            if entries:
                rows = np.concatenate(rows)
                yield pd.DataFrame({"entry": np.concatenate(entries), **{c: frame[c].to_numpy()[rows] for c in ("id", "n", "largest")}})

    return run


def _set_pairs(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of text_a and text_b in each row; equal neighbours in text_b are hashed once."""
    if not len(batch):
        return
    other = batch.column("text_b")
    new = np.append(True, pc.not_equal(other[1:], other[:-1]).to_numpy(zero_copy_only=False).astype(bool))
    others = _sets(other.filter(pa.array(new)), size)
    for own, next_other in zip(_sets(batch.column("text_a"), size), new, strict=True):
        against = next(others) if next_other else against
        yield own, against


def _compare(size: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for own, against in _set_pairs(batch, size):
                common = len(np.intersect1d(own, against, assume_unique=True))
                links.append(100 * common >= percent * (len(own) + len(against) - common))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return run


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity, by counting common shingles."""
    return _with_texts(pairs, texts).mapInArrow(_compare(size, percent), "a long, b long")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with text_a and text_b.

    The text of `a` travels to that of `b`, once for each pair.
    """
    pairs = sized(pairs, "pairs")
    left = texts.join(pairs.withColumnRenamed("a", "id"), "id").select(F.col("id").alias("a"), "b", F.col("text").alias("text_a"))
    right = texts.join(pairs.select(F.col("b").alias("id")), "id", "left_semi").select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return left.join(right, "b").select("a", "b", "text_a", "text_b")


def tokens_in_common(both: int, percent: int) -> int:
    """How many tokens two similar sets have in common at least, if their sizes add up to `both`."""
    return -(-percent * both // (100 + percent))


def differing_tokens(own: np.ndarray, centre: np.ndarray, percent: int) -> tuple[int, bool, int, int, np.ndarray]:
    """How a set differs from its centre: (lacking, similar, short, long, tokens).

    `lacking` tokens of the centre are missing, `similar` says if both are
    similar, and `tokens` are those that only one of them has. A set that is
    similar to this one differs from the centre in some of the same tokens, in
    whatever order these are put: one is among the first `short` if the other
    set is not similar to the centre, and among the first `long` if it is but
    this one isn't.
    """
    added = np.setdiff1d(own, centre, assume_unique=True)
    lacking = np.setdiff1d(centre, own, assume_unique=True)
    tokens = np.concatenate([added, lacking])
    too_few = tokens_in_common(len(own) + len(centre), percent) - (len(own) - len(added))
    # So many of the differing tokens are shared with any similar set that is far from the centre.
    shared = max(1, len(lacking) + percent * (len(own) - len(centre)) // (100 + percent) + 1)
    return len(lacking), too_few <= 0, max(0, len(tokens) - shared + 1), max(0, len(tokens) - max(1, too_few) + 1), tokens


def _differences(size: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(a), len(b), *differing_tokens(a, b, percent)) for a, b in _set_pairs(batch, size)]
            if rows:
                n, n_centre, lacking, similar, short, long, tokens = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("a"),
                        "centre": batch.column("b"),
                        "n": pa.array(n, pa.int64()),
                        "n_centre": pa.array(n_centre, pa.int64()),
                        "lacking": pa.array(lacking, pa.int64()),
                        "similar": pa.array(similar, pa.bool_()),
                        "short": pa.array(short, pa.int32()),
                        "long": pa.array(long, pa.int32()),
                        "tokens": pa.ListArray.from_arrays(ends, np.concatenate(tokens).view(np.int64)),
                    }
                )

    return run


def differences(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """How the set of `a` differs from that of `b`, its centre, for each pair."""
    schema = "id long, centre long, n long, n_centre long, lacking long, similar boolean, short int, long int, tokens array<long>"
    return _with_texts(pairs, texts).mapInArrow(_differences(size, percent), schema)


@in_small_batches
def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of (id, text) that are linked by similar texts.

    Two rows link when their sets of `size`-word shingles have `percent` or
    more of their union in common. Null and blank texts have an empty set and
    link with nothing; fewer words than `size` make one shingle. Returns id,
    n_shingles and component_id, the smallest id that links reach, one row for
    each input row. `id` must be an integer; rows with a null id are
    returned as their own, null, component, and rows that repeat an id are
    each answered.

    Equal sets count as one, under their smallest id, so any number of exact
    copies costs one comparison. Each set is first compared with one member of
    the largest group that it shares entries with, again and again as long as
    this connects a tenth of those compared; so large groups of copies grow
    together. All pairs that are still unconnected follow: those of small
    entries one by one, those of large entries if they differ from the centre
    of the entry's largest group in the same tokens.
    """
    texts = docs.select(F.col("id").cast("long"), "text")
    schema = "id long, n long, common int, common_with_any int, digest string, tokens array<long>"
    common = docs.sparkSession.sparkContext.broadcast(common_groups(texts, size))
    first = staged(texts.mapInArrow(_beginnings(size, percent, common), schema), "beginnings")
    filled = first.where("n > 0 and id is not null").withColumn("row_key", F.xxhash64("digest", "id"))
    classes = filled.groupBy("digest", "n").agg(F.min("id").alias("rep"))
    copies = filled.select("digest", "n", "id", "row_key").join(classes, ["digest", "n"]).where("id <> rep").select("row_key")
    reps = filled.join(sized(copies, "copies"), "row_key", "left_anti")

    shared = staged(_met_by_several(reps.select("id", F.posexplode("tokens").alias("place", "token")), "token"), "shared_tokens")
    comparable = staged(comparable_sets(reps, shared, percent), "comparable")
    entries = staged(index_entries(shared, comparable, percent), "entries")

    groups = docs.sparkSession.createDataFrame([], "id long, component_id long")
    tried = None
    for turn in count():
        pairs = staged(_with_main_groups(entries, groups, turn), "pairs_with_main")
        similar = staged(verified(pairs, texts, size, percent), "similar")
        links = similar.unionByName(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")))
        groups = staged(connected(links), "groups")
        tried = pairs if tried is None else tried.unionByName(pairs)
        if 10 * similar.count() <= pairs.count():
            break

    large = F.col("sets") > RARE_SETS
    differing = staged(differences(_with_centres(entries.where(large), groups), texts, size, percent), "differences")
    links = differing.where("similar").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    groups = staged(connected(links.unionByName(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")))), "groups")
    rest = _unconnected(entries.where(~large), groups, comparable, percent).unionByName(_differing_alike(differing, groups, percent))
    rest = staged(rest.distinct().join(tried, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        links = groups.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
        groups = connected(links.unionByName(verified(rest, texts, size, percent)))
    whole = classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "digest", "n", F.coalesce("component_id", "rep").alias("component_id")
    )
    return first.join(whole, ["digest", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _grouped_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries that hold several groups, with each id's group (of), the largest one (main) and how many ids there are (held)."""
    named = entries.join(groups, "id", "left").withColumn("of", F.coalesce("component_id", "id")).drop("component_id")
    sizes = named.groupBy("entry", "of").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("entry").agg(
        F.max_by("of", F.struct("members", "of")).alias("main"), F.count("*").alias("of_entry"), F.sum("members").alias("held")
    )
    return named.join(largest.where("of_entry > 1").select("entry", "main", "held"), "entry")


def _with_main_groups(entries: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """For each id outside the main group of an entry, one member of such a group; another one each turn."""
    named = _grouped_entries(entries, groups)
    members = named.where("of = main").groupBy("entry").agg(F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("member"))
    met = named.where("of <> main").join(members, "entry").groupBy("id", "member").agg(F.count("*").alias("k"))
    best = met.groupBy("id").agg(F.max_by("member", F.struct("k", "member")).alias("member"))
    return best.select(F.greatest("id", "member").alias("a"), F.least("id", "member").alias("b")).distinct()


def _unconnected(entries: DataFrame, groups: DataFrame, comparable: DataFrame, percent: int) -> DataFrame:
    """Pairs that share entries but no group, if their sizes and common tokens allow the similarity.

    In each entry the smaller groups meet all of it, so each pair is met once
    for each entry that it shares.
    """
    named = _grouped_entries(entries, groups)
    small = named.where("of <> main").select("entry", *(F.col(c).alias(f"{c}_x") for c in ("id", "of", "n", "largest")))
    other = named.select("entry", *(F.col(c).alias(f"{c}_y") for c in ("id", "of", "n", "largest")), "main")
    met = small.join(other, "entry").where("of_x <> of_y and (of_y = main or id_x > id_y) and n_x <= largest_y and n_y <= largest_x")
    single = F.when(F.col("n_x") == 0, 1).otherwise(0)
    pairs = met.groupBy(F.greatest("id_x", "id_y").alias("a"), F.least("id_x", "id_y").alias("b")).agg(F.sum(single).alias("rare"))
    for side in "ab":
        known = ["n", "common", F.size("frequent").alias("frequent")]
        own = comparable.select(F.col("id").alias(side), F.struct(*known).alias(f"of_{side}"))
        pairs = pairs.join(own, side)
    smaller = {name: F.least(f"of_a.{name}", f"of_b.{name}") for name in ("n", "common", "frequent")}
    fits = 100 * smaller["n"] >= percent * F.greatest("of_a.n", "of_b.n")
    return pairs.where(fits & (F.col("rare") + smaller["frequent"] >= smaller["common"])).select("a", "b").distinct()


def _with_centres(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Each id (a) with the centres (b) of the main groups that it meets: their members with the most entries."""
    named = _grouped_entries(entries, groups)
    members = named.where("of = main").groupBy("main", "id").agg(F.count("*").alias("k"))
    centres = members.groupBy("main").agg(F.max_by("id", F.struct("k", -F.col("id"))).alias("b"))
    return named.select(F.col("id").alias("a"), "main").distinct().join(centres, "main").where("a <> b").select("a", "b").distinct()


def _differing_alike(differing: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share enough tokens in which they differ from a common centre.

    One of each pair is not similar to the centre, since both would be in its group otherwise.
    """
    tokens = _first_differing(differing, groups)
    near, far = tokens.where("place < short"), tokens.where("not similar and place < long")
    shared = f"lacking_x + lacking_y - n_centre + ceil({percent} * (n_x + n_y) / {100 + percent})"
    fits = f"{shared} <= least(most_x, most_y)"

    def met(x: DataFrame, y: DataFrame, where: str) -> DataFrame:
        known = ["id", "of", "n", "lacking", "main", "most"]
        x = x.select("entry", "n_centre", *(F.col(c).alias(f"{c}_x") for c in known))
        y = y.select("entry", *(F.col(c).alias(f"{c}_y") for c in known))
        return x.join(y, "entry").where(f"{where} and {fits}").select(F.greatest("id_x", "id_y").alias("a"), F.least("id_x", "id_y").alias("b"))

    both_far = near.where("not similar")
    pairs = met(both_far.where("of <> main"), both_far, "of_x <> of_y and (of_y = main_y or id_x > id_y)")
    return pairs.unionByName(met(near.where("similar"), far.where("of <> of_centre"), "true")).distinct()


def _first_differing(differing: DataFrame, groups: DataFrame) -> DataFrame:
    """The tokens in which sets of several groups differ from a centre, with their place in each set.

    Those that no other group has come first and are left out, then the others
    from rare to common. `most` counts the tokens from this place on.
    """
    of_centre = groups.select(F.col("id").alias("centre"), F.col("component_id").alias("of_centre"))
    known = differing.join(of_centre, "centre", "left").withColumn("of_centre", F.coalesce("of_centre", "centre"))
    tokens = known.withColumn("differing", F.size("tokens")).withColumn("token", F.explode("tokens")).drop("tokens")
    named = _grouped_entries(tokens.withColumn("entry", F.xxhash64("centre", "token")).drop("token"), groups)
    of_set = Window.partitionBy("id", "centre")
    before = F.row_number().over(of_set.orderBy(F.desc("held"), "entry"))
    named = named.withColumn("most", before).withColumn("place", F.col("differing") - F.col("most"))
    return staged(named.where("place < short or (not similar and place < long)"), "differing_tokens")
