"""Language identification by sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marten.llm.linear import FtrlClassifier, softmax
from marten.llm.schemas import extended
from marten.llm.words import mix
from marten.sources.tables import read_table

#: Texts the classifier learns from, shared equally by the languages, and the least share of a language that has as many.
TRAINING_TEXTS, LEAST_TEXTS = 2_000, 50
#: Lengths of the n-grams, and the number of hashed features.
LENGTHS, FEATURES = (1, 2, 3), 1 << 16
#: TF-IDF values are shares of a text's n-grams; this brings them to the size the learning rate expects.
SCALE = 50.0
SLICE_CHARS = 1 << 19

_WORDLIKE = re.compile(r"[^\W\d_]")


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    part, held = [], 0
    for text in texts:
        text = text or ""
        if part and held + len(text) > SLICE_CHARS:
            yield part
            part, held = [], 0
        part.append(text.lower())
        held += len(text)
    if part:
        yield part


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the feature at every character of the joined texts (-1 where an n-gram would span two), and where texts start."""
    gap = " " * max(LENGTHS)
    codes = np.frombuffer((" " + (gap + " ").join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    firsts = np.cumsum([0] + [len(t) + 1 + len(gap) for t in texts[:-1]])
    value = np.zeros(len(codes), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        value = value[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :] + np.uint64(n)
        if n in LENGTHS:
            feature = np.full(len(codes), -1, np.int64)
            feature[: len(value)] = (mix(value) >> np.uint64(64 - 16)).astype(np.int64)
            for back in range(1, n):
                feature[firsts[1:] - back] = -1
            yield feature, firsts


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text and their shares of its n-grams."""
    for batch in batches:
        rows, shares = [], []
        for text in batch.column("text").to_pylist():
            feature = np.concatenate([f for f, _ in _features([(text or "").lower()])])
            row, n = np.unique(feature[feature >= 0], return_counts=True)
            rows.append(row.astype(np.int32).tobytes())
            shares.append((n / n.sum()).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(shares, pa.binary()), batch.column("lang")], names=["rows", "shares", "lang"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts that have each feature, and under ``FEATURES`` the number of all texts."""
    count, seen = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES + 1, bool)
    for batch in batches:
        for part in _slices(batch.column("text").to_pylist()):
            found = [(feature, np.append(firsts, len(feature))) for feature, firsts in _features(part)]
            for n in range(len(part)):
                for feature, firsts in found:
                    seen[feature[firsts[n] : firsts[n + 1]]] = True
                seen[FEATURES] = True
                count += seen
                seen[:] = False
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(count[used])], names=["feature", "texts"])


def _sample(df: DataFrame, most: int) -> DataFrame:
    """Rows of every language, chosen by a hash of ``key``. Rows that repeat the last key chosen all stay."""
    slim = df.select("lang", F.xxhash64("key").alias("hash"))
    each = max(LEAST_TEXTS, most // max(1, slim.select("lang").distinct().count()))
    ranked = slim.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("rank") <= each)
    return df.join(F.broadcast(ranked.groupBy("lang").agg(F.max("hash").alias("last"))), "lang").where(F.xxhash64("key") <= F.col("last"))


def learn_languages(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = TRAINING_TEXTS):
    """Languages, and the weight of every feature for each, from texts whose language is known.

    Each language gives an equal share of ``most`` texts, but ``LEAST_TEXTS`` if
    that is more, or all it has. N-grams are weighted by their rarity in all
    texts whose language is known. Every fifth text of a language serves the
    calibration instead. Without any text there are no languages.
    """
    known = df.where(F.col(key).isNotNull() & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    known = known.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = _sample(known, most).select("text", "lang").mapInArrow(_counts, "rows binary, shares binary, lang string").toArrow().to_pylist()
    found.sort(key=lambda r: (r["lang"], r["rows"]))
    languages = sorted({r["lang"] for r in found})
    if not languages:
        return [], np.zeros((FEATURES, 0), np.float32)
    rows = [np.frombuffer(r["rows"], np.int32) for r in found]
    spread = np.zeros(FEATURES + 1, np.int64)
    counted = known.select("text").mapInArrow(_spread, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    spread[counted["feature"].to_numpy()] = counted["texts"].to_numpy()
    rarity = np.log((1 + spread[FEATURES]) / (1 + spread[:FEATURES])) + 1
    examples = [(r, SCALE * rarity[r] * np.frombuffer(f["shares"], np.float32)) for r, f in zip(rows, found)]
    labels = np.array([languages.index(r["lang"]) for r in found])
    tested = (np.arange(len(found)) - np.searchsorted(labels, labels)) % 5 == 4
    model = FtrlClassifier(FEATURES, len(languages), l1=0.02).fit([e for e, t in zip(examples, tested) if not t], labels[~tested])
    model.calibrate([e for e, t in zip(examples, tested) if t], labels[tested])
    return languages, (SCALE * rarity[:, None] * model.weights() / model.temperature).astype(np.float32)


def logits(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Calibrated class scores of whole texts."""
    out = []
    weights = np.vstack([weights, np.zeros((1, weights.shape[1]), np.float32)])  # feature -1 weighs nothing
    for part in _slices(texts):
        total, n = 0, 0
        for feature, firsts in _features(part):
            total = total + np.add.reduceat(weights[feature], firsts, axis=0, dtype=np.float64)
            n = n + np.add.reduceat(feature >= 0, firsts, dtype=np.int64)
        out.append(total / n[:, None])
    return np.concatenate(out) if out else np.zeros((0, weights.shape[1]))


def has_letter(text: str) -> bool:
    """True unless ``text`` has no letter; fractions, superscripts and circled digits are none."""
    return any(m[0].isalpha() for m in _WORDLIKE.finditer(text))


def identify_languages(df: DataFrame, model, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and its probability ``score``, replaced where present.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts if no language was learned.
    """
    languages, weights = model
    df = df.drop("lang_pred", "score")
    schema = extended(df, "lang_pred string, score double")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            known = np.array([bool(languages and t and has_letter(t)) for t in texts], bool)
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            if known.any():
                p = softmax(logits([t for t, k in zip(texts, known) if k], weights))
                names[known], scores[known] = np.array(languages, object)[p.argmax(axis=1)], p.max(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return df.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A third of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(documents.drop("lang"), learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
