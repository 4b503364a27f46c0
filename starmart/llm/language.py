"""Language identification by interpolated Kneser-Ney models over characters.

Every language has a model of four-letter sequences, learned from labelled
texts. A text belongs to the language whose model needs the fewest bits per
character. Texts that even the best model finds as odd as shuffled letters are
rejected.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.counts import added_up, summed
from starmart.llm.rows import map_arrays, stored

ORDER = 4
#: A model lists the sequences that make up at least this share of their length's counts, so at most 2**17 of each length.
LEAST_SHARE = 2.0**-17
UNKNOWN = "und"
ALPHABET = 1 << 16


@cache
def _letter_table() -> np.ndarray:
    """For each code point the 16-bit code of its lower-case letter or mark; 0 for everything else."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if unicodedata.category(char)[0] in "LM":
            lower = ord(char.lower()[0])
            table[point] = (lower ^ lower >> 16) & 0xFFFF or 1
    return table


def sequences(text: str | None) -> np.ndarray:
    """Each character of the text with the three before it, packed into 64 bits, the character itself lowest.

    Case is ignored, and every run of other characters than letters is one gap (0).
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = _letter_table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([np.zeros(ORDER - 1, np.uint16), codes, np.zeros(1, np.uint16)])
    kept = codes != 0
    kept[1:] |= codes[:-1] != 0
    kept[:ORDER - 1] = True
    codes = codes[kept].astype(np.uint64)
    size = len(codes) - ORDER + 1
    packed = np.zeros(size, np.uint64)
    for place in range(ORDER):
        packed |= codes[place:place + size] << np.uint64(16 * (ORDER - 1 - place))
    return packed


def has_letters(text: str | None) -> bool:
    """Whether any character is a letter; marks without one tell no language."""
    return any(map(str.isalpha, text or ""))


def sequence_counts(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """How often each four-character sequence stands in each language's texts (``lang``, ``packed``, ``n``)."""
    def count(rows):
        texts = defaultdict(list)
        held = 0

        def flush():
            for language, arrays in texts.items():
                for keys, n in added_up((a, np.ones(len(a), np.int64)) for a in arrays):
                    yield np.full(len(keys), language, object), keys.view(np.int64), n

        for language, text in rows:
            texts[language].append(sequences(text))
            held += len(texts[language][-1])
            if held > 1 << 21:
                yield from flush()
                texts.clear()
                held = 0
        yield from flush()

    rows = labelled.filter(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    counts = map_arrays(rows.select(F.col(language_column).cast("string"), F.col(text_column)), count,
                        {"lang": "string", "packed": "long", "n": "long"})
    return counts.groupBy("lang", "packed").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _shorter(packed: np.ndarray, order: int) -> np.ndarray:
    """The sequences without their earliest characters, ``order`` long."""
    return packed & np.uint64((1 << 16 * order) - 1)


@dataclass
class Level:
    """Sequences of one length: ``log_prob`` of the last character after the others, and the
    ``log_backoff`` of each context, for one language (a vector) or all (a column each)."""

    keys: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


@dataclass
class Counted:
    """The sequences of one length that a model lists (sorted ``keys``) and how often each was ``seen``.

    ``totals`` (for each context of the keys, sorted) and ``discount`` come
    from all sequences of that length, listed or not.
    """

    keys: np.ndarray
    seen: np.ndarray
    totals: np.ndarray
    discount: float


def _discount(once: int, twice: int) -> float:
    return once / (once + 2 * twice) if once and twice else 0.5


def interpolated(tables: list[Counted]) -> list[Level]:
    """The model of one language from its counts, single characters first.

    What the listed sequences leave of a context's probability is its back-off
    weight, so sequences that are not listed share it by their shorter forms.
    """
    levels: list[Level] = []
    for order, table in enumerate(tables, 1):
        contexts, place = np.unique(table.keys >> np.uint64(16), return_inverse=True)
        own = (table.seen - table.discount) / table.totals[place]
        backoff = np.maximum(1 - np.bincount(place, own, len(contexts)), 1e-12)
        lower = np.exp(log_probs(levels, _shorter(table.keys, order - 1)))
        levels.append(Level(table.keys, np.log(own + backoff[place] * lower), contexts, np.log(backoff)))
    return levels


def kneser_ney(packed: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The interpolated model of one language that lists every sequence, from single characters up to whole ones.

    Shorter sequences count the different characters seen before them, not
    their occurrences. ``packed`` must be sorted and not empty.
    """
    tables = [(packed, counts)]
    for order in range(ORDER - 1, 0, -1):
        longer = tables[0][0]
        tables.insert(0, summed(_shorter(longer, order), np.ones(len(longer), np.int64)))
    return interpolated([
        Counted(keys, seen, summed(keys >> np.uint64(16), seen)[1], _discount((seen == 1).sum(), (seen == 2).sum()))
        for keys, seen in tables])


def log_probs(levels: list[Level], packed: np.ndarray) -> np.ndarray:
    """The natural log probability of each sequence's last character, backing off to shorter contexts."""
    if not levels:
        return np.full(len(packed), -np.log(ALPHABET))
    level = levels[-1]
    if not len(level.keys):
        return log_probs(levels[:-1], _shorter(packed, len(levels) - 1))
    at, known = _find(level.keys, packed)
    out = level.log_prob[at].astype(np.float64)
    missing = packed[~known]
    if len(missing):
        context, seen = _find(level.contexts, missing >> np.uint64(16))
        rest = log_probs(levels[:-1], _shorter(missing, len(levels) - 1))
        rest = rest[:, None] if out.ndim > rest.ndim else rest
        backoff = level.log_backoff[context]
        out[~known] = np.where(seen if out.ndim == 1 else seen[:, None], backoff, 0) + rest
    return out


@dataclass
class LanguageModels:
    """All languages' models side by side, so that one search in a sorted array serves them all.

    ``shuffled``: per language the mean bits a character takes without its
    context; ``spread``: the deviation of the bits it takes with it.
    """

    languages: list[str]
    levels: list[Level]
    shuffled: np.ndarray
    spread: np.ndarray

    @classmethod
    def side_by_side(cls, single: dict[str, list[Level]], shuffled: dict[str, float], spread: dict[str, float]) -> LanguageModels:
        languages = sorted(single)
        models = [single[language] for language in languages]
        levels = []
        for order in range(1, ORDER + 1 if models else 1):
            keys = np.unique(np.concatenate([m[order - 1].keys for m in models]))
            contexts = np.unique(np.concatenate([m[order - 1].contexts for m in models]))
            backoff = np.zeros((len(contexts), len(models)), np.float32)
            for column, model in enumerate(models):
                at, seen = _find(model[order - 1].contexts, contexts)
                backoff[seen, column] = model[order - 1].log_backoff[at[seen]]
            levels.append(Level(keys, np.column_stack([log_probs(m[:order], keys) for m in models]).astype(np.float32),
                                contexts, backoff))
        return cls(languages, levels, np.array([shuffled[x] for x in languages]), np.array([spread[x] for x in languages]))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text reads like that language at all.

        A text is rejected if it takes more bits than the language's letters in
        random order would; the limit is wider for short texts, whose mean varies.
        """
        packed = sequences(text)
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0, False
        bits = -log_probs(self.levels, packed).mean(axis=0) / np.log(2)
        best = int(np.argmin(bits))
        root = np.sqrt(len(packed))
        limit = self.shuffled[best] + 4 * self.spread[best] / root
        score = 1 / np.exp2((bits[best] - bits) * root).sum()
        return self.languages[best], float(score), bool(bits[best] <= limit)


def _listed(table: DataFrame, order: int) -> dict[str, Counted]:
    """Each language's frequent sequences of one length, with discount and context totals over all of them.

    Single characters are all listed.
    """
    sums = table.groupBy("lang").agg(F.sum("n").alias("total"), F.count_if(F.col("n") == 1).alias("once"),
                                     F.count_if(F.col("n") == 2).alias("twice")).toPandas().set_index("lang")
    if sums.empty:
        return {}
    least = table.sparkSession.createDataFrame(
        [(language, float(total * LEAST_SHARE) if order > 1 else 0.0) for language, total in sums["total"].items()],
        "lang string, least double")
    keys = table.join(F.broadcast(least), "lang").filter("n >= least").select("lang", "packed", "n").toPandas()
    contexts = table.groupBy("lang", F.shiftrightunsigned("packed", 16).alias("context")).agg(
        F.sum("n").alias("total"), F.max("n").alias("most")).join(F.broadcast(least), "lang").filter(
        "most >= least").select("lang", "context", "total").toPandas()
    totals = {language: own.sort_values("context")["total"].to_numpy(np.int64) for language, own in contexts.groupby("lang")}
    return {language: Counted(*summed(own["packed"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.int64)),
                              totals[language], _discount(*sums.loc[language, ["once", "twice"]]))
            for language, own in keys.groupby("lang")}


def _bits_taken(counts: DataFrame, single: dict[str, list[Level]]) -> pd.DataFrame:
    """Per language, over all its texts: the mean bits a character takes without context, and the deviation with it."""
    shared = counts.sparkSession.sparkContext.broadcast(single)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, own in batch.groupby("lang"):
                model, n = shared.value[language], own["n"].to_numpy(np.float64)
                packed = own["packed"].to_numpy(np.int64).view(np.uint64)
                bits = -log_probs(model, packed) / np.log(2)
                alone = -log_probs(model[:1], _shorter(packed, 1)) / np.log(2)
                yield pd.DataFrame([(language, n.sum(), n @ bits, n @ bits**2, n @ alone)],
                                   columns=["lang", "n", "bits", "squares", "alone"])

    sums = counts.mapInPandas(measure, "lang string, n double, bits double, squares double, alone double") \
        .groupBy("lang").agg(*[F.sum(name).alias(name) for name in ("n", "bits", "squares", "alone")]).toPandas().set_index("lang")
    spread = np.sqrt(np.maximum(sums["squares"] / sums["n"] - (sums["bits"] / sums["n"]) ** 2, 0))
    return pd.DataFrame({"shuffled": sums["alone"] / sums["n"], "spread": spread})


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModels:
    """Learn a model of each language from all labelled texts; rows without text or language are left out.

    Counting runs in the executors, and all statistics cover every sequence.
    Only those with at least ``LEAST_SHARE`` of their language's counts are
    then listed in the model; the others' probability goes to shorter ones.
    """
    counts = table = stored(sequence_counts(labelled, text_column, language_column), "letter-sequences")
    tables = [_listed(counts, ORDER)]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("packed").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("packed")
        table = stored(table.groupBy("lang", shorter).agg(F.count("*").alias("n")), "letter-sequences")
        tables.insert(0, _listed(table, order))
    if not tables[0]:
        return LanguageModels([], [], np.zeros(0), np.zeros(0))
    none = Counted(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), 0.5)
    single = {language: interpolated([table.get(language, none) for table in tables]) for language in tables[0]}
    taken = _bits_taken(counts, single)
    return LanguageModels.side_by_side(single, taken["shuffled"], taken["spread"])


def identified(models: LanguageModels, docs: DataFrame, text: Column) -> Column:
    """A struct column of ``language``, ``score`` and ``accepted`` for each ``text``.

    A text that is null, empty or without letters is ``und`` with score 0 and
    is not accepted, and so is every text if no language was learned. Ties go
    to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [shared.value.identify(text) for text in texts]
            yield pd.DataFrame(rows, columns=["language", "score", "accepted"])

    return F.pandas_udf(run, "language string, score double, accepted boolean")(text)
