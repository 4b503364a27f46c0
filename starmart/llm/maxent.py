"""A hashed maximum-entropy language model over words.

All words are the leaves' contents of a tree of classes. The probability of a
word is that of the branch taken at every level after the words before it,
times that of the word within its leaf. Listed words share a branch at the
top with words that have alike neighbours; further down, and for rarer words,
the word's hash decides. Every branching is a softmax over weights found by
hashing its place in the tree with the history: the last word, the last two
classes, and skips to the second and third word back. The tree gets deeper
and the table of weights longer as the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.counts import added_up, summed
from starmart.llm.rows import map_arrays, map_rows, stored
from starmart.llm.words import NOT_SPACE, WordBlock, word_blocks

#: A word that makes up at least this share of all words is looked up in memory: at most 2**20 words.
LISTED_SHARE = 2.0**-20
#: The classes at the top are learned from the words that make up at least this share: at most 2**14 words.
FREQUENT_SHARE = 2.0**-14
BRANCHES = 32
NEIGHBOURS = 64
BATCH_WORDS = 2048
STEP = 0.6
#: A task learns from at least this many words for every row of weights that it sends, if there are as many.
WORDS_PER_ROW = 32
#: How many words must have met a weight before it moves at full speed.
CAUTION = 4.0
SMOOTHING = 0.1
#: Stands for the end of a text.
END = np.uint64(1)


def tokens(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """The block's word hashes with an end after each text, and where each text starts."""
    return np.insert(block.hashes, block.first[1:], END), block.first + np.arange(len(block.first))


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` (its hash) in the only column of ``texts``, ends of texts included."""
    def count(rows):
        parts = (tokens(block)[0] for block in word_blocks(rows, NOT_SPACE))
        for words, n in added_up((part, np.ones(len(part), np.int64)) for part in parts):
            yield words.view(np.int64), n

    return map_arrays(texts, count, {"word": "long", "n": "long"}).groupBy("word").agg(F.sum("n").alias("n"))


def tree_depth(distinct: int) -> int:
    """Levels of the tree, so that it has at least as many leaves as the square root of the ``distinct`` words."""
    depth = 2
    while BRANCHES ** (2 * depth) < distinct:
        depth += 1
    return depth


def table_rows(distinct: int) -> int:
    """Rows of the weight table: they double when the vocabulary has grown eightfold."""
    return 1 << max(12, int(np.ceil(np.log2(max(distinct, 1)) / 3)) + 9)


@dataclass
class Model:
    """``words`` (sorted hashes) with their ``counts`` and top ``classes``, and the softmax ``weights``.

    ``total`` and ``distinct`` count the words of all training texts.
    ``leaf_mass`` is each leaf's smoothed number of words, with a share for
    words not seen in training; ``usual`` holds, for every branching of the
    tree, the log shares that these give without a history.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int
    leaf_mass: np.ndarray
    usual: np.ndarray
    weights: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of each wanted word (0 if it is not listed) and its class at the top of the tree (then 0)."""
        if not len(self.words):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(self.words, wanted), len(self.words) - 1)
        listed = self.words[at] == wanted
        return np.where(listed, self.counts[at], 0), np.where(listed, self.classes[at], 0)


def branches(classes: np.ndarray, words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's way down the tree: the branchings it meets, the branch taken at each, and its leaf.

    Branchings are numbered level by level from the top.
    """
    taken = [classes] + [(words >> np.uint64(5 * level) & np.uint64(BRANCHES - 1)).astype(np.int64) for level in range(1, depth)]
    met, place, first = [], np.zeros(len(words), np.int64), 0
    for level, branch in enumerate(taken):
        met.append(first + place)
        place = place * BRANCHES + branch
        first += BRANCHES**level
    return np.column_stack(met), np.column_stack(taken), place


def usual_shares(leaf_mass: np.ndarray) -> np.ndarray:
    """The log share of every branch at every branching of the tree."""
    levels = []
    while len(leaf_mass) > 1:
        leaf_mass = leaf_mass.reshape(-1, BRANCHES)
        levels.append(np.log(leaf_mass / leaf_mass.sum(axis=1, keepdims=True)))
        leaf_mass = leaf_mass.sum(axis=1)
    return np.concatenate(levels[::-1]).astype(np.float32)


def histories(classes: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of what stands before each word: the last word, the second and third back, the last two classes.

    The places before a text look all alike.
    """
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))

    def back(values, steps):
        moved = np.roll(values, steps)
        moved[place < steps] = 2
        return moved.astype(np.uint64)

    pair = back(classes, 1) * np.uint64(BRANCHES) + back(classes, 2)
    return np.column_stack([back(words, 1), back(words, 2), back(words, 3), pair])


def weight_rows(keys: np.ndarray, met: np.ndarray, size: int) -> np.ndarray:
    """Rows of the weight table, whose ``size`` is a power of two, for histories at the branchings ``met``.

    Below the top only the last word and the last two classes count.
    """
    if len(met) and met[0] > 0:
        keys = keys[:, ::3]
    kinds = np.arange(1, keys.shape[1] + 1, dtype=np.uint64)
    mixed = (keys + kinds + met[:, None].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32) & np.uint64(size - 1)).view(np.int64)


def branch_probabilities(model: Model, weights: np.ndarray, rows: np.ndarray, met: np.ndarray) -> np.ndarray:
    """The probability of every branch at each branching met, after its history."""
    scores = model.usual.take(met, axis=0)
    for column in rows.T:
        scores += weights.take(column, axis=0)
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    scores /= np.einsum("ij->i", scores)[:, None]
    return scores


def nearest_class(neighbours: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The class, from 1, whose centre is most like each word's neighbours."""
    shares = np.sqrt(neighbours / np.maximum(neighbours.sum(axis=1, keepdims=True), 1))
    return np.argmin((centres**2).sum(axis=1) - 2 * shares @ centres.T, axis=1) + 1


def group_words(neighbours: np.ndarray, groups: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Put words, the most frequent first, into classes from 1 to ``groups`` by their neighbours (k-means).

    Returns the classes and their centres.
    """
    shares = np.sqrt(neighbours / np.maximum(neighbours.sum(axis=1, keepdims=True), 1))
    centres = [shares[0]]
    nearest = np.full(len(shares), np.inf)
    for _ in range(min(groups, len(shares)) - 1):  # start from words far from each other
        nearest = np.minimum(nearest, ((shares - centres[-1]) ** 2).sum(axis=1))
        centres.append(shares[np.argmax(nearest * neighbours.sum(axis=1) ** 0.5)])
    centres = np.array(centres)
    for _ in range(rounds):
        group = nearest_class(neighbours, centres) - 1
        for number in np.unique(group):
            centres[number] = shares[group == number].mean(axis=0)
    return nearest_class(neighbours, centres), centres


def _word_classes(texts: DataFrame, listed: np.ndarray, frequent: int) -> np.ndarray:
    """The top class of every listed word, the most frequent first, by the ``NEIGHBOURS`` most frequent words beside it.

    The first ``frequent`` words are grouped; all others join the group they are most like.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(listed)

    def count(rows):
        listed = shared.value
        by_hash = np.argsort(listed)
        ordered = listed[by_hash]

        def pairs():
            for block in word_blocks(rows, NOT_SPACE):
                words, _ = tokens(block)
                at = np.minimum(np.searchsorted(ordered, words), len(listed) - 1)
                at = np.where(ordered[at] == words, by_hash[at], -1)
                for word, beside in ((at[1:], at[:-1]), (at[:-1], at[1:])):
                    both = (word >= 0) & (beside >= 0) & (beside < NEIGHBOURS)
                    yield word[both] * NEIGHBOURS + beside[both], np.ones(both.sum(), np.int64)

        yield from added_up(pairs())

    sums = stored(map_arrays(texts, count, {"pair": "long", "n": "long"}).groupBy("pair").agg(F.sum("n").alias("n")), "neighbours")
    known = sums.filter(F.col("pair") < frequent * NEIGHBOURS).toPandas()
    neighbours = np.zeros(frequent * NEIGHBOURS)
    neighbours[known["pair"].to_numpy(np.int64)] = known["n"]
    classes = np.ones(len(listed), np.int64)
    classes[:frequent], centres = group_words(neighbours.reshape(-1, NEIGHBOURS), BRANCHES - 1)

    def join_groups(rows):
        for word, pairs, n in rows:
            beside = np.zeros((1, NEIGHBOURS))
            beside[0, np.array(pairs) % NEIGHBOURS] = n
            yield word, int(nearest_class(beside, centres)[0])

    others = sums.filter(F.col("pair") >= frequent * NEIGHBOURS).groupBy(F.floor(F.col("pair") / NEIGHBOURS).alias("word")).agg(
        F.collect_list("pair").alias("pairs"), F.collect_list("n").alias("n"))
    found = map_rows(others, join_groups, {"word": "long", "class": "int"}, batch_rows=10_000).toPandas()
    classes[found["word"].to_numpy(np.int64)] = found["class"]
    return classes


def sums_of_groups(rows: np.ndarray, order: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The sum of each group of ``rows``: ``order`` lists their places group by group, and groups start at ``begin``.

    Most groups are small, and ``np.add.reduceat`` takes long over each group
    whatever its size. So each group's first rows are added for all groups at
    once, and only what is left of the larger ones is reduced.
    """
    sizes = np.diff(begin, append=len(order))
    sums = rows.take(order.take(begin), axis=0)
    larger = np.flatnonzero(sizes > 1)
    for done in (1, 2):
        sums[larger] += rows.take(order.take(begin.take(larger) + done), axis=0)
        larger = larger[sizes.take(larger) > done + 1]
    if len(larger):
        left = sizes.take(larger) - 3
        first = np.cumsum(left) - left
        places = np.repeat(begin.take(larger) + 3 - first, left) + np.arange(left.sum())
        sums[larger] += np.add.reduceat(rows.take(order.take(places), axis=0), first)
    return sums


def _descend(model: Model, rows: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Follow the gradient over a partition's texts, from the model's weights; return new weights and how much each row has met."""
    weights = model.weights.copy()
    steepness = np.full(len(weights), (CAUTION / BATCH_WORDS) ** 2, np.float32)
    for block in word_blocks(rows, NOT_SPACE):
        words, first = tokens(block)
        classes = model.find(words)[1]
        keys = histories(classes, words, first)
        met, taken, _ = branches(classes, words, tree_depth(model.distinct))
        for start in range(0, len(words), BATCH_WORDS):
            some = slice(start, start + BATCH_WORDS)
            for at, target in zip(met[some].T, taken[some].T):
                used = weight_rows(keys[some], at, len(weights))
                slope = branch_probabilities(model, weights, used, at)
                slope[np.arange(len(target)), target] -= 1
                order = np.argsort(used.ravel().astype(np.uint16 if len(weights) <= 1 << 16 else np.int64), kind="stable")
                touched = used.ravel()[order]
                begin = np.flatnonzero(np.concatenate([[True], touched[1:] != touched[:-1]]))
                slopes = sums_of_groups(slope, order // used.shape[1], begin) / np.float32(BATCH_WORDS)
                touched = touched[begin]
                steep = steepness.take(touched) + np.einsum("ij,ij->i", slopes, slopes)
                steepness[touched] = steep
                slopes *= (STEP / np.sqrt(steep))[:, None]
                weights[touched] = weights.take(touched, axis=0) - slopes
    return weights, steepness - np.float32((CAUTION / BATCH_WORDS) ** 2)


def _train_round(texts: DataFrame, model: Model) -> np.ndarray:
    """Let every partition update the weights on its own texts, and average each row by how much the partitions have met it.

    Tasks send their weights in slices. These are added up as streams in two
    steps, first within groups of partitions, so no task meets the weights of
    all of them and none holds more than one set.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    slices, groups = 16, 64

    def learn(rows):
        weights, met = _descend(shared.value, rows)
        if met.any():
            group = TaskContext.get().partitionId() % groups
            for number, part in enumerate(np.array_split(np.column_stack([weights * met[:, None], met]), slices)):
                yield number, group, part.astype(np.float32).tobytes()

    def add(rows):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for number, group, part in rows:
            sums[number, group] = sums.get((number, group), 0) + np.frombuffer(part, np.float32).astype(np.float64)
        for (number, group), part in sums.items():
            yield number, group, part.astype(np.float32).tobytes()

    columns = {"slice": "int", "group": "int", "part": "binary"}
    # Small partitions learn together, so the weights sent stay small beside the texts.
    tasks = max(1, model.total // (WORDS_PER_ROW * len(model.weights)))
    learned = map_rows(texts.coalesce(tasks), learn, columns, batch_rows=slices)
    grouped = map_rows(learned.repartition("slice", "group"), add, columns, batch_rows=slices).withColumn("group", F.lit(0))
    parts = map_rows(grouped.repartition(slices, "slice"), add, columns, batch_rows=1).orderBy("slice").collect()
    if not parts:
        return model.weights
    sums = np.concatenate([np.frombuffer(part.part, np.float32) for part in parts]).reshape(len(model.weights), BRANCHES + 1)
    return sums[:, :-1] / np.maximum(sums[:, -1:], np.float32(1e-30))


def new_model(words: np.ndarray, n: np.ndarray, classes: np.ndarray, total: int, distinct: int, rare_mass: np.ndarray) -> Model:
    """A model that knows word frequencies only; ``rare_mass`` is what unlisted words add to each leaf."""
    depth = tree_depth(distinct)
    leaf_mass = rare_mass + np.bincount(branches(classes, words, depth)[2], n + SMOOTHING, BRANCHES**depth) + SMOOTHING
    order = np.argsort(words)
    return Model(words[order], n[order], classes[order], total, distinct, leaf_mass, usual_shares(leaf_mass),
                 np.zeros((table_rows(distinct), BRANCHES), np.float32))


def train(docs: DataFrame, rounds: int = 1, text_column: str = "text") -> tuple[Model, DataFrame]:
    """Learn from all texts of ``docs``; returns the model and the stored counts of all words (``word``, ``n``).

    Every round is one pass of gradient updates over all texts.
    """
    texts = docs.select(F.col(text_column))
    counts = stored(word_counts(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_listed = F.col("n") >= total * LISTED_SHARE
    listed = counts.filter(is_listed).orderBy(F.desc("n"), "word").toPandas()
    words, n = listed["word"].to_numpy(np.int64).view(np.uint64), listed["n"].to_numpy(np.int64)
    frequent = int((n >= total * FREQUENT_SHARE).sum())
    classes = _word_classes(texts, words, frequent) if frequent else np.zeros(len(words), np.int64)
    # Unlisted words are in the first branch at the top; below it their hash tells the leaf, as in ``branches``.
    depth = tree_depth(distinct)
    leaf = sum(F.shiftright("word", 5 * level).bitwiseAND(BRANCHES - 1) * BRANCHES ** (depth - 1 - level) for level in range(1, depth))
    rare = counts.filter(~is_listed).groupBy(leaf.alias("leaf")).agg((F.sum("n") + SMOOTHING * F.count("*")).alias("mass")).toPandas()
    rare_mass = np.zeros(BRANCHES**depth)
    rare_mass[rare["leaf"].to_numpy(np.int64)] = rare["mass"]
    model = new_model(words, n, classes, total, distinct, rare_mass)
    for _ in range(rounds):
        model = replace(model, weights=_train_round(texts, model))
    return model, counts


def _score_block(model: Model, block: WordBlock) -> Iterator[tuple]:
    """For each text: words, words listed, both log probabilities without the unlisted words' own parts, and those words."""
    words, first = tokens(block)
    counts, classes = model.find(words)
    listed = counts > 0
    own = np.where(listed, np.log10(counts + SMOOTHING), 0)
    keys = histories(classes, words, first)
    met, taken, leaf = branches(classes, words, tree_depth(model.distinct))
    score = own - np.log10(model.leaf_mass)[leaf]
    for start in range(0, len(words), BATCH_WORDS):
        some = slice(start, start + BATCH_WORDS)
        for at, target in zip(met[some].T, taken[some].T):
            likely = branch_probabilities(model, model.weights, weight_rows(keys[some], at, len(model.weights)), at)
            score[some] += np.log10(np.maximum(likely[np.arange(len(likely)), target], 1e-30))
    base = own - np.log10(model.total + SMOOTHING * (model.distinct + 1))
    texts = zip(np.add.reduceat(listed, first[:-1], dtype=np.int64).tolist(), np.add.reduceat(base, first[:-1]).tolist(),
                np.add.reduceat(score, first[:-1]).tolist(), first[:-1], first[1:])
    for key, (known, base_score, full_score, start, end) in zip(block.keys, texts):
        rare, times = summed(words[start:end][~listed[start:end]], np.ones(end - start - known, np.int64))
        yield *key, int(end - start), known, base_score, full_score, rare.view(np.int64).tolist(), times.tolist()


def scored(docs: DataFrame, model: Model, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           keep: dict[str, Column] | None = None) -> DataFrame:
    """Score every whole text with the model and with the plain word frequencies behind it.

    Returns a row per document: ``doc_id``, the columns of ``keep`` (boolean),
    ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.
    A null or empty text is its end alone. Counts of words too rare to be
    listed in the model are joined from ``counts``.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows):
        for block in word_blocks(rows, NOT_SPACE):
            yield from _score_block(shared.value, block)

    rows = docs.select(F.col(id_column).cast("long"), *[column.alias(name) for name, column in keep.items()], F.col(text_column))
    columns = {"doc_id": "long", **dict.fromkeys(keep, "boolean"), "n_tokens": "long", "n_known": "long",
               "base_score": "double", "score": "double", "rare": "array<long>", "times": "array<long>"}
    listed = stored(map_rows(rows, score, columns).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = listed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
    own = rare.join(counts, rare["rare"] == counts["word"], "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("also_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("own"))
    added = F.coalesce("own", F.lit(0.0))
    return listed.join(own, "row", "left").select(
        "doc_id", *keep, "n_tokens", (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base_score") + added).alias("base_score"),
        (F.col("score") + added).alias("score"))
