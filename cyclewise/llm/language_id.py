"""Language identification of texts that may mix several languages.

A language is a distribution over character trigrams, counted over all
labelled texts.  A document is taken as a mixture of languages:
expectation-maximisation estimates how much of it each language explains.
Languages are added to its set, the largest first, as long as the
likelihood gains more than a penalty that grows with the text's length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import schema_with, whole_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
GRAM_SLOTS = 1 << 14
# Characters handled at a time.
BLOCK_CHARS = 1 << 19
EM_STEPS = 10
# The search for further languages ends when this many in a row brought no gain.
VAIN_LANGUAGES = 2
# A further language must raise the log-likelihood by this many times log(number of trigrams).
PENALTY = 3.0


@dataclass
class LanguageModel:
    """``grams`` holds one row of trigram probabilities for each language."""

    languages: list[str]
    grams: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    """The text's character trigrams, lower-cased and padded with spaces, as slot numbers."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(50)).astype(np.int64)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"], strict=True):
            total = counts.setdefault(language, np.zeros(GRAM_SLOTS, np.int64))
            total += np.bincount(_trigrams(text), minlength=GRAM_SLOTS)
    for language, total in counts.items():
        slots = np.nonzero(total)[0]
        yield pd.DataFrame({"lang": language, "slot": slots, "n": total[slots]})


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) that has a label.

    The counts are summed on the executors; the driver gets one table of
    fixed width per language.
    """
    rows = (labelled.where("lang IS NOT NULL").select("lang", whole_text().alias("text"))
            .mapInPandas(_count_grams, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    grams = np.full((len(languages), GRAM_SLOTS), 0.5)
    grams[np.searchsorted(languages, rows["lang"]), rows["slot"].to_numpy(int)] += rows["n"]
    return LanguageModel(languages, grams / grams.sum(axis=1, keepdims=True))


def _mixtures(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Each text's language proportions; languages outside its chosen set get 0."""
    slots, counts, sizes = [], [], []
    for text in texts:
        count = np.bincount(_trigrams(text), minlength=GRAM_SLOTS)
        own = np.nonzero(count)[0]
        slots.append(own)
        counts.append(count[own])
        sizes.append(len(own))
    starts = np.cumsum([0, *sizes[:-1]])
    doc = np.repeat(np.arange(len(texts)), sizes)
    likely = model.grams.astype(np.float32)[:, np.concatenate(slots)]
    count = np.concatenate(counts).astype(np.float32)
    total = np.add.reduceat(count, starts)

    def fitted(share: np.ndarray, steps: int = EM_STEPS) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            part = share[:, doc] * likely
            part *= count / part.sum(axis=0)
            share = np.add.reduceat(part, starts, axis=1) / total
        return share, np.add.reduceat(count * np.log((share[:, doc] * likely).sum(axis=0)), starts)

    n = len(model.languages)
    everything, _ = fitted(np.full((n, len(texts)), 1 / n, np.float32))
    place = np.argsort(np.argsort(-everything, axis=0, kind="stable"), axis=0)
    best, best_value, best_size = np.zeros_like(everything), np.full(len(texts), -np.inf), np.zeros(len(texts), int)
    for size in range(1, n + 1):
        searched = size - best_size <= VAIN_LANGUAGES
        if not searched.any():
            break
        start = np.where(place < size, np.maximum(everything, 1e-6), 0)
        share, value = fitted((start / start.sum(axis=0)).astype(np.float32), EM_STEPS if size > 1 else 0)
        value = value - PENALTY * (size - 1) * np.log(total)
        better = searched & (value > best_value)
        best[:, better], best_value[better], best_size[better] = share[:, better], value[better], size
    return best


def _identifier(model: LanguageModel):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found, scores, sets = [UNDETERMINED] * len(texts), [0.0] * len(texts), [""] * len(texts)
            rows, chars = [], 0
            for i, text in enumerate([*texts, None]):
                if text is not None and model.languages and any(map(str.isalpha, text)):
                    rows.append(i)
                    chars += len(text)
                if rows and (text is None or chars > BLOCK_CHARS):
                    shares = _mixtures(model, [texts[r] for r in rows])
                    for r, share in zip(rows, shares.T, strict=True):
                        found[r], scores[r] = model.languages[int(share.argmax())], min(1.0, float(share.max()))
                        sets[r] = ",".join(x for x, s in zip(model.languages, share, strict=True) if s > 0)
                    rows, chars = [], 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(scores), pa.array(sets)],
                                             [*batch.schema.names, "lang_pred", "score", "languages"])
    return identify


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (largest share), score (that share) and languages (the chosen set, comma-joined).

    A text that is missing or has no letter gets ``und``, 0 and an empty
    set; so does every text if nothing was labelled.  Only the text is looked at.
    Columns of ``docs`` with those names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    return docs.mapInArrow(_identifier(model), schema_with(docs, [], "lang_pred string, score double, languages string"))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold of documents kept from training, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
