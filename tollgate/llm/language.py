"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to three
characters, present or absent) that they have in common.  A Nyström map over a
few landmark texts turns that kernel into features, and one-versus-rest kernel
ridge regression learns a score per language.  Tasks score texts in batches
with two matrix products: texts by landmarks, then landmarks by languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.texts import batches, map_texts

UNKNOWN = "und"

# Bounds of the labelled sample that the classifier is fitted on.
SAMPLE_ROWS = 1200
SAMPLE_LANGUAGES = 200
LANDMARKS = 128

RIDGE = 1e-3
NGRAM_LENGTHS = (1, 2, 3)
BUCKET_BITS = 16

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def letters(text: str | None) -> str:
    """Lower-cased words of a text with one space between them; empty if it has no letter."""
    plain = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return plain if any(map(str.isalpha, plain)) else ""  # signs such as ½ count as parts of words


class Spectrum:
    """Finds the distinct n-grams of a whole text, as bucket numbers."""

    def __init__(self) -> None:
        self.seen = np.zeros(1 << BUCKET_BITS, dtype=bool)

    def of(self, plain: str) -> np.ndarray:
        points = np.frombuffer(f" {plain} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for n in NGRAM_LENGTHS:
            codes = np.full(len(points) - n + 1, n, dtype=np.uint32)
            for k in range(n):
                codes += points[k : len(points) - n + 1 + k]
                codes *= _STEPS[k]
                codes ^= codes >> np.uint32(15)
            self.seen[codes >> np.uint32(32 - BUCKET_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass
class Model:
    languages: list[str]
    columns: np.ndarray  # bucket -> column of `landmarks`, or -1
    landmarks: np.ndarray  # one row per landmark, scaled to unit length
    weights: np.ndarray  # landmarks x languages
    bias: np.ndarray

    def scores(self, spectra: list[np.ndarray]) -> np.ndarray:
        """One row per text, one column per language; about 1 for its language and -1 for others."""
        present = np.zeros((len(spectra), self.landmarks.shape[1]), dtype=np.float32)
        for row, found in zip(present, spectra, strict=True):
            at = self.columns[found]
            row[at[at >= 0]] = 1 / np.sqrt(len(found))
        return (present @ self.landmarks.T) @ self.weights + self.bias


def fit(spectra: list[np.ndarray], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Nyström kernel ridge regression over the n-gram sets of labelled texts."""
    languages = sorted(set(labels))
    order = {name: i for i, name in enumerate(languages)}
    target = np.full((len(labels), len(languages)), -1.0)
    target[np.arange(len(labels)), [order[name] for name in labels]] = 1.0
    # landmarks take turns over the languages, so that each has its share
    turn: dict[str, int] = {}
    ranked = sorted(range(len(labels)), key=lambda i: (turn.update({labels[i]: turn.get(labels[i], 0) + 1}) or turn[labels[i]], i))
    chosen = ranked[:landmarks]
    used = np.unique(np.concatenate([spectra[i] for i in chosen]))
    columns = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    columns[used] = np.arange(len(used))
    marks = np.zeros((len(chosen), len(used)), dtype=np.float32)
    for row, i in zip(marks, chosen, strict=True):
        row[columns[spectra[i]]] = 1 / np.sqrt(len(spectra[i]))
    plain = Model(languages, columns, marks, np.eye(len(chosen), dtype=np.float32), np.zeros(1, dtype=np.float32))
    kernel = np.concatenate([plain.scores(spectra[i : i + 100]) for i in range(0, len(spectra), 100)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = np.hstack([kernel @ root, np.ones((len(labels), 1))])
    penalty = ridge * len(labels) * np.eye(features.shape[1])
    penalty[-1, -1] = 0
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ target)
    return Model(languages, columns, marks, (root @ solved[:-1]).astype(np.float32), solved[-1].astype(np.float32))


def train(labelled: DataFrame) -> Model | None:
    """Fits a model on rows with doc_id, text and lang; None if no row has both a label and letters.

    The sample holds at most SAMPLE_ROWS texts, shared evenly by the (at most
    SAMPLE_LANGUAGES, most frequent) languages and chosen by a hash of doc_id.
    Only the n-gram set of each sampled whole text, a few kilobytes whatever
    its length, reaches the driver.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = [r["lang"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(SAMPLE_LANGUAGES).collect()]
    if not languages:
        return None
    by_draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        labelled.select("doc_id", "lang")
        .where(F.col("lang").isin(languages))
        .withColumn("draw", F.row_number().over(by_draw))
        .where(F.col("draw") <= max(1, SAMPLE_ROWS // len(languages)))
        .select("doc_id")
    )

    def spectra(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum()
        for batch in rows:
            found = []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                if plain := letters(text):
                    bits = np.zeros(1 << BUCKET_BITS, dtype=bool)
                    bits[spectrum.of(plain)] = True
                    found.append((lang, np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.binary())], names=["lang", "bits"])

    # the sample is bounded by SAMPLE_ROWS ids
    rows = map_texts(labelled.join(F.broadcast(sample), "doc_id", "left_semi"), spectra, "lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["bits"])))
    return fit([np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8))) for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model | None, keep: list[str] | None = None, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Adds the predicted language and its score (0 to 1) to `docs`, judging each whole `text`.

    Texts that are NULL or have no letter are `und` with score 0, and so is
    every text when there is no model.  `keep` names the columns to return
    (all by default), `names` the two new ones; columns that are already called
    so, in capital or small letters, are replaced.
    """
    taken = {name.lower() for name in names}
    kept = [c for c in (keep if keep is not None else docs.columns) if c.lower() not in taken]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, known = Spectrum(), shared.value
        for batch in batches(rows, 256):
            plain = [letters(text) for text in batch.column(0).to_pylist()]
            own = [i for i, text in enumerate(plain) if text and known]
            found_names, scores = [UNKNOWN] * len(plain), np.zeros(len(plain))
            if own:
                found = known.scores([spectrum.of(plain[i]) for i in own])
                best = found.argmax(axis=1)
                scores[own] = np.clip((1 + found[np.arange(len(own)), best]) / 2, 0, 1)
                for i, k in zip(own, best, strict=True):
                    found_names[i] = known.languages[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found_names, pa.string()), pa.array(scores)], names=[*kept, *names])

    fields = [*(docs.schema[c] for c in kept), T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    return map_texts(docs.select(F.col("text"), *kept), judged, T.StructType(fields))
