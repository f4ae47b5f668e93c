"""Language identification with Kneser-Ney character models.

For each language, Spark counts all sequences of four characters in the texts
known to be in it.  From those counts comes an interpolated Kneser-Ney model: how
likely a character is after the three before it, backed by shorter contexts that count in how many
different places a sequence occurs.  A model is a few arrays sorted by the hash of
the sequence.  A text is given the language whose model needs the fewest bits per character.
It is rejected if even that takes more bits than texts of the language normally do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.llm.arrays import mix
from coverwise.llm.repeats import batches_of
from coverwise.llm.steps import saved

ORDER = 4
_SPACE = 0x20
_SLOT_BITS = 18


@cache
def letters() -> np.ndarray:
    """The 16-bit symbol of each code point: lower-case letters by their last 16 bits, everything else a blank."""
    table = np.full(0x110000, _SPACE, np.uint16)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0]) & 0xFFFF
            if table[i] == _SPACE:  # no letter may pass for a blank
                table[i] = 0xFFFF
    return table


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character packed with the three before it into 64 bits, and the range of each text."""
    points = np.frombuffer("".join(f"   {t}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for t in texts])
    symbols = letters()[points].astype(np.uint64)
    for size in (1, 2):
        symbols[size:] |= symbols[:-size] << np.uint64(16 * size)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.arange(bounds[-1]) + 3 * (np.repeat(np.arange(len(texts)), lengths) + 1)
    return symbols[inside], bounds


def text_groups(column: pa.Array, size: int = 256) -> Iterator[tuple[int, list[str]]]:
    """The column's texts, null as empty, some at a time."""
    for first in range(0, len(column), size):
        yield first, [t or "" for t in column.slice(first, size).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch], kept: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, of = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(of, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, texts in text_groups(batch.column("text")):
            for lang in set(langs[first:first + len(texts)]):
                grams, _ = sequences([t for t, x in zip(texts, langs[first:], strict=False) if x == lang])
                parts = found.setdefault(lang, [])
                parts.append(np.unique(grams, return_counts=True))
                if sum(len(g) for g, _ in parts) > kept // 4:
                    found[lang] = [summed(parts)]
    for lang, parts in found.items():
        grams, n = summed(parts)
        yield from batches_of({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n})


def gram_counts(known: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all of ``known``."""
    counts = known.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return saved(counts, "sequences")


def character_models(counts: DataFrame) -> dict[str, CharacterModel]:
    """A model of every sequence in ``counts`` for each language; they are fetched one language at a time."""
    models = {}
    for lang in sorted(row.lang for row in counts.select("lang").distinct().collect()):
        rows = counts.where(F.col("lang") == lang).select("gram", "n").toArrow()
        models[lang] = CharacterModel(rows.column("gram").to_numpy().view(np.uint64), rows.column("n").to_numpy())
    return models


class CharacterModel:
    """Interpolated Kneser-Ney over packed sequences, as arrays sorted by hash."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, ones / (ones + 2 * twos)) if ones else 0.5
            contexts, of = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(of, counts), np.bincount(of)
            self.levels.insert(0, (*self._sorted(grams, np.maximum(counts - discount, 0) / total[of]),
                                   *self._sorted(contexts, discount * kinds / total)))
            grams = np.sort(grams & np.uint64((1 << (16 * (order - 1))) - 1))
            grams, counts = np.unique(grams, return_counts=True)

    @staticmethod
    def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys)
        order = np.argsort(hashes)
        return hashes[order], values[order].astype(np.float32)

    @staticmethod
    def _find(keys: np.ndarray, hashes: np.ndarray, values: np.ndarray, other: float) -> np.ndarray:
        wanted = mix(keys)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return np.where(hashes[at] == wanted, values[at], other)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each sequence's last character takes after the others."""
        chance = np.full(len(grams), 2.0 ** -16)
        for order, (keys, chances, contexts, rest) in enumerate(self.levels, 1):
            gram = grams & np.uint64((1 << (16 * order)) - 1) if order < ORDER else grams
            chance = self._find(gram, keys, chances, 0.0) + self._find(gram >> np.uint64(16), contexts, rest, 1.0) * chance
        return -np.log2(chance)


@dataclass
class LanguageModel:
    """One character model per language, the bits per character that its texts stay below, and the sharpness of scores."""

    models: dict[str, CharacterModel]
    ceilings: np.ndarray
    sharpness: float = 1.0
    _known: np.ndarray | None = field(default=None, repr=False)
    _bits: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": None, "_bits": None}

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and whether the text has a letter."""
        grams, bounds = sequences(texts)
        if self._known is None:
            self._known = np.zeros(1 << _SLOT_BITS, np.uint64)
            self._bits = np.zeros((1 << _SLOT_BITS, len(self.models)), np.float32)
        slot = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)
        new = np.flatnonzero(self._known[slot] != grams)
        fresh, of = np.unique(grams[new], return_inverse=True)
        computed = np.stack([m.bits(fresh) for m in self.models.values()], axis=1).astype(np.float32)
        bits = self._bits[slot]
        bits[new] = computed[of]
        home = (fresh * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)
        _, one = np.unique(home, return_index=True)
        self._known[home[one]], self._bits[home[one]] = fresh[one], computed[one]

        total = np.zeros((len(grams) + 1, bits.shape[1]))
        np.cumsum(bits, axis=0, dtype=np.float64, out=total[1:])
        n_letters = np.concatenate([[0], np.cumsum((grams & np.uint64(0xFFFF)) != _SPACE)])[bounds]
        return np.diff(total[bounds], axis=0) / np.maximum(np.diff(bounds), 1)[:, None], np.diff(n_letters) > 0

    def scores(self, entropies: np.ndarray) -> np.ndarray:
        weights = np.exp2((entropies.min(axis=1, keepdims=True) - entropies) * self.sharpness)
        return weights / weights.sum(axis=1, keepdims=True)


def fit_languages(known: DataFrame, calibrated_on: int = 250) -> LanguageModel:
    """Learn from all rows of ``known`` (columns ``lang, text``; rows with a null in either are skipped).

    Models keep every sequence, so they grow with the variety of the texts.  Rejection and scores are calibrated on ``calibrated_on`` different texts of each language.
    """
    known = known.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    models = character_models(gram_counts(known))
    model = LanguageModel(models, np.full(len(models), np.inf))
    keyed = known.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    picked = keyed.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= calibrated_on)  # keys first: no task sends texts that are not used
    sample = keyed.join(F.broadcast(picked), ["lang", "key"]).dropDuplicates(["lang", "key"]).toPandas()
    sample = sample[sample["lang"].isin(list(models))]
    if len(sample):
        parts = [model.entropies(texts) for _, texts in text_groups(pa.array(sample["text"], pa.string()), 64)]
        entropies, lettered = (np.concatenate(x) for x in zip(*parts, strict=True))
        truth = np.array([list(models).index(x) for x in sample["lang"]])
        own = entropies[np.arange(len(truth)), truth]
        for i in range(len(models)):
            if (mine := own[(truth == i) & lettered]).size:
                model.ceilings[i] = np.quantile(mine, 0.99) + 1.0
        losses = {}
        for sharpness in 2.0 ** np.arange(-2, 7):
            model.sharpness = sharpness
            losses[sharpness] = -np.log(np.maximum(model.scores(entropies)[np.arange(len(truth)), truth], 1e-9)).mean()
        model.sharpness = min(losses, key=losses.get)
    return model


def _identify(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    found = model.value
    names = np.array([*found.models, "und"], object)
    for batch in batches:
        for first, texts in text_groups(batch.column("text")):
            entropies, lettered = found.entropies(texts)
            best = entropies.argmin(axis=1)
            least = entropies.min(axis=1)
            yield from batches_of({
                "doc_id": batch.column("doc_id").slice(first, len(texts)),
                "lang_pred": pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                "score": np.where(lettered, found.scores(entropies).max(axis=1), 0.0),
                "bits_per_char": np.where(lettered, least, 0.0),
                "rejected": ~lettered | (least > found.ceilings[best])})


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_char, rejected`` for each row of ``docs`` (columns ``doc_id, text``).

    ``lang_pred`` is the likeliest learned language, also of a rejected text, and ``und`` for a text without any letter
    (null and empty ones too), whose score is 0.  ``rejected`` marks texts that no model fits.  Every row,
    also a repeated one or one without a doc_id, gives one result.  Other columns are ignored.
    """
    if not model.models:
        return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "'und' AS lang_pred", "0D AS score", "0D AS bits_per_char", "true AS rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_identify, model=shared), "doc_id long, lang_pred string, score double, bits_per_char double, rejected boolean")


def documents_identified(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identified(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
