"""Toxicity of documents from their sentences, by multiple-instance learning.

Labels say whether a document is toxic, not where. Every sentence gets a probability from its words'
hashed features; a document is toxic if any sentence is, so the sentences' probabilities combine by
noisy-or: 1 - (1 - p1)(1 - p2)... Training fits that product to the document labels, which makes the
sentences that explain a label stand out. These are returned with the score.

Null and empty texts have no sentence and score 0, and everything does if there were no labels of both
kinds. Rows are kept as they are, repeated or not.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import words
from fxroll.llm.language_id import held_out
from fxroll.llm.tokens import slices

# Labelled documents used of each kind, about.
TEXTS_PER_LABEL = 3_000
STEPS = 80
# Gain per weight below which a feature stays out: chance words of one or two documents do not count.
LEAST_GAIN = 3e-4
# A sentence is innocent to begin with, so that a long text is not toxic for its length.
FIRST_BIAS = -10.0
THRESHOLD = 0.3
# Sentences with at least this probability are reported as offending.
OFFENDING = 0.2
FEATURES = {"prefixes": (3, 4, 5)}
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])

SCHEMA = "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>"


class Model(NamedTuple):
    """Weights of word features, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences of a batch of texts that have words."""

    of_word: np.ndarray  # sentence of each word
    of_text: np.ndarray  # text of each sentence
    first_word: np.ndarray  # first word of each sentence


def split_sentences(found: words.Words) -> Sentences:
    """Sentences end at a full stop, exclamation or question mark, or line feed, and with the text."""
    ends = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[found.block])])[found.places]
    text = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
    new = np.ones(len(ends), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    return Sentences(np.cumsum(new) - 1, text[new], np.flatnonzero(new))


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Fit sentence weights to document labels; weight is what each document stands for."""
    found = words.words_of(texts)
    codes, features = words.distinct_features(found, **FEATURES)
    sentences = split_sentences(found)
    weights, squares = np.zeros(1 << words.FEATURE_BITS), np.full(1 << words.FEATURE_BITS, 1e-8)
    bias, bias_squares = FIRST_BIAS, 1e-8
    used = np.unique(features)
    weight = weight / weight.sum()
    for _ in range(STEPS):
        by_word = weights[features].sum(axis=1)
        logits = bias + np.bincount(sentences.of_word, by_word[codes], len(sentences.of_text))
        # -log(1 - p) adds up over sentences.
        total = np.bincount(sentences.of_text, _softplus(logits), len(toxic)).clip(1e-9)
        slope = weight * np.where(toxic, 1.0 / np.expm1(total.clip(max=500)), -1.0)
        by_sentence = slope[sentences.of_text] / (1.0 + np.exp(-logits.clip(-50)))
        per_word = np.bincount(codes, by_sentence[sentences.of_word], len(features))
        change = np.bincount(features.ravel(), np.repeat(per_word, features.shape[1]), len(weights))[used]
        squares[used] += change**2
        step = 0.3 / np.sqrt(squares[used])
        moved = weights[used] + step * change
        weights[used] = np.sign(moved) * np.maximum(0.0, np.abs(moved) - step * LEAST_GAIN)
        bias_squares += by_sentence.sum() ** 2
        bias += 0.1 * by_sentence.sum() / np.sqrt(bias_squares)
    return Model(weights.astype(np.float32), bias)


def _score(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text"), words.SLICE_BYTES):
            doc_ids = batch.column("doc_id").slice(at, len(texts))
            at += len(texts)
            scores, offending = np.zeros(len(texts)), [[] for _ in range(len(texts))]
            found = words.words_of(texts)
            if model is not None and len(found.places):
                codes, features = words.distinct_features(found, **FEATURES)
                sentences = split_sentences(found)
                by_word = model.weights[features].sum(axis=1)
                logits = model.bias + np.bincount(sentences.of_word, by_word[codes], len(sentences.of_text))
                scores = -np.expm1(-np.bincount(sentences.of_text, _softplus(logits), len(texts)))
                chances = 1.0 / (1.0 + np.exp(-logits.clip(-50)))
                # Positions in characters: bytes that do not continue one.
                characters = np.concatenate([[0], np.cumsum((found.block & 0xC0) != 0x80)])
                last = np.append(sentences.first_word[1:], len(found.places)) - 1
                sizes = np.diff(found.bounds)
                for s in np.flatnonzero(chances >= OFFENDING).tolist():
                    text, w = sentences.of_text[s], last[s]
                    zero = characters[found.offsets[text]]
                    start = characters[found.places[sentences.first_word[s]]] - zero
                    end = characters[found.places[w] + sizes[w]] - zero
                    offending[text].append({"start": int(start), "end": int(end), "score": float(chances[s])})
            yield pa.record_batch(
                [doc_ids, pa.array(np.clip(scores, 0.0, 1.0)), pa.array(offending, pa.list_(span))],
                names=["doc_id", "score", "offending"],
            )


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Model | None:
    """Train on a bounded random sample of the labelled documents (doc_id, text; doc_id, toxic)."""
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    # At most about TEXTS_PER_LABEL rows of each kind, so the sample may be broadcast.
    shares = {k: min(1.0, TEXTS_PER_LABEL / n) for k, n in counts.items()}
    chosen = known.filter(" OR ".join(
        f"toxic = {k} AND pmod(xxhash64(doc_id), 1000000) < {share * 1_000_000}" for k, share in shares.items()
    ))
    sample = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "toxic").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    weight = np.where(toxic, 1.0 / shares[1], 1.0 / shares[0])
    return fit(rows["text"].combine_chunks(), toxic, weight)


def score_toxicity(documents: DataFrame, model: Model | None) -> DataFrame:
    """Score all documents (doc_id, text): doc_id, score, and the offending sentences (in characters)."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _score(batches, model), SCHEMA)


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table, learning from three quarters of the labels."""
    documents, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    model = learn_toxicity(documents, labels.filter(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending",
    )
