"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams of its lower-case letters, weighted by
TF-IDF and scaled to length one.  For every language the vectors of a bounded sample are
clustered into a few centroids, and a text gets the language of the centroid with the
largest cosine.  A text that is farther from that centroid than nearly all labelled texts
of the language is marked as not accepted.  These distances and the document frequencies
are taken from all labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castnet.llm.common import for_python, padded_buffer, stored, text_blocks

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 4

#: Texts per language from which the centroids are learned.
SAMPLE = 500
#: Share of a language's labelled texts that may lie beyond the distance at which texts are not accepted.
OUTSIDE = 0.005
#: Cosines are counted in steps of this size.
COSINE_STEP = 1e-4

#: Lower-case ASCII letters and all bytes of other letters as they are, everything else a space.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of DIMENSIONS hashed trigram counts per text; a null text has none."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    data, offsets = padded_buffer(lowered, b"  ", b" ")
    seen = LETTERS[data].astype(np.uint32)
    codes = (seen[:-2] << 16) | (seen[1:-1] << 8) | seen[2:]
    slots = (codes * np.uint32(2654435761)) >> np.uint32(20)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))[2:]
    # Left out: trigrams that begin in the text before, and those with no letter at the middle.
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1]] = True
    begins[offsets[:-1] + 1] = True
    inside = ~begins[2:] & (seen[1:-1] != 32)
    where = owner[inside] * DIMENSIONS + slots[inside]
    return np.bincount(where, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, n: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """Up to ``n`` unit centroids of unit ``vectors``: spherical k-means from far-apart starts."""
    centroids = _unit(vectors.mean(0, keepdims=True))
    while len(centroids) < min(n, len(vectors)):
        farthest = (vectors @ centroids.T).max(1).argmin()
        centroids = np.vstack((centroids, vectors[farthest]))
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.stack([
            vectors[nearest == k].mean(0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]))
    return centroids


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, the IDF weights, and the least cosine accepted."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, cosine, accepted) of each text."""
        cosines = _unit(trigram_counts(texts) * self.weights) @ self.centroids.T
        best = cosines.argmax(1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return [self.languages[k] for k in best], score, score >= self.least[best]


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learns centroids from at most about SAMPLE rows of each language, picked by a hash of their ids, and the rest from all rows.

    Rows without a language, a text or an id are left out; None if nothing is left.
    """
    rows = for_python(labelled).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    sample = stored(
        rows.join(F.broadcast(sizes), "lang").where(order < (1.5 * SAMPLE + 50) * (1 << 30) / F.col("n"))
        .withColumn("_at", F.row_number().over(Window.partitionBy("lang").orderBy(order, "id", "text")))
        .where(F.col("_at") <= SAMPLE).select("lang", "text"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)  # the last place counts the texts
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                total[:-1] += (trigram_counts(texts) > 0).sum(0)
                total[-1] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["slot", "n"])

    counts = rows.select("text").mapInArrow(spread, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(DIMENSIONS + 1)
    total[counts["slot"]] = counts["n"]
    if not total[-1]:
        return None
    weights = (np.log((1 + total[-1]) / (1 + total[:-1])) + 0.1).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_unit(trigram_counts(t) * weights) for t in text_blocks(pa.array(group["text"], pa.string()))])
        vectors = vectors[vectors.any(1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": []})
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": cluster(vectors).tolist()})

    learned = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>")
    learned = learned.toPandas().sort_values("lang", kind="stable")
    if learned.empty:
        return None
    languages, found = learned["lang"].tolist(), np.array(learned["centroid"].tolist(), np.float32)
    own = {lang: found[[x == lang for x in languages]] for lang in set(languages)}

    def cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for lang in set(batch.column("lang").to_pylist()) & set(own):
                for texts in text_blocks(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    vectors = _unit(trigram_counts(texts) * weights)
                    nearest = (vectors[vectors.any(1)] @ own[lang].T).max(1)
                    seen.update((lang, step) for step in np.floor(nearest / COSINE_STEP).astype(int).tolist())
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int64()),
                                          pa.array(list(seen.values()), pa.int64())], ["lang", "step", "n"])

    steps = rows.select("lang", "text").mapInArrow(cosines, "lang string, step long, n long")
    least = {r["lang"]: r["least"] * COSINE_STEP for r in steps.groupBy("lang").agg(
        F.percentile("step", OUTSIDE, F.col("n")).alias("least")).collect()}
    return LanguageModel(languages, found, weights, np.array([least[lang] for lang in languages]))


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``accepted`` for each text.

    A null text, one without a letter, and every text if there is no model, is ``und`` with
    score 0 and not accepted.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return unknown

    @F.arrow_udf("lang string, score double, accepted boolean")
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [model.predict(t) for t in text_blocks(texts, 2_000_000)]
            lang = [x for p in parts for x in p[0]]
            score, accepted = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in (1, 2))
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted.astype(bool))],
                names=["lang", "score", "accepted"])

    return F.when(text.rlike(r"\p{L}"), nearest(text)).otherwise(unknown)
