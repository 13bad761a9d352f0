"""Language identification word by word, for texts that switch between languages.

A linear-chain conditional random field labels every word. Its features are the word itself (a learned
lexicon), its first and last letters and its letter triples; its transitions are learned from training
chains that switch between labelled texts. Forward-backward gives each word's probabilities, and a
document's language is the one with the largest share of its words.

Null texts and texts without a letter get UNDETERMINED with score 0, and so does everything if there
was nothing to learn from. Rows are kept as they are, repeated or not.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import words
from fxroll.llm.tokens import slices

UNDETERMINED = "und"
# Labelled texts used per language, about, and the words taken from a random place of each.
TEXTS_PER_LANGUAGE = 1_500
WORDS_PER_TEXT = 64
# Words labelled as one chain; longer texts are several chains.
CHAIN = 64
# Training chains consist of stretches of this many words, each from another text.
STRETCH = 16
STEPS = 40
LEAST_SHARE = 0.3
FEATURES = {"prefixes": (1, 2, 3, 4), "suffixes": (1, 2, 3, 4), "grams": 8}

SCHEMA = "doc_id long, lang_pred string, score double"


class Model(NamedTuple):
    """Weights of features and transitions per language."""

    languages: list[str]
    emissions: np.ndarray
    transitions: np.ndarray


def word_probabilities(
    scores: np.ndarray, real: np.ndarray, transitions: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over chains.

    scores: chains x words x languages; real: which words exist (a chain's words come first).
    Returns each word's probabilities and, if asked for, the expected number of each transition.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~real] = 1.0
    moves = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        step = (forward[:, t - 1] @ moves) * local[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        step = (backward[:, t + 1] * local[:, t + 1]) @ moves.T
        step /= step.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(real[:, t + 1, None], step, 1.0)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    if not count_moves:
        return both, None
    ahead = backward[:, 1:] * local[:, 1:]
    pairs = forward[:, :-1, :, None] * moves * ahead[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both, pairs[real[:, 1:]].sum(axis=0)


def fit(texts: list[str], labels: list[str]) -> Model | None:
    """Train on labelled texts by gradient ascent with a step size of its own for every weight."""
    languages = sorted(set(labels))
    if not languages:
        return None
    found = words.words_of(pa.array(texts, pa.string()))
    codes, features = words.distinct_features(found, **FEATURES)
    if not len(codes):
        return None
    own = np.repeat([languages.index(x) for x in labels], np.diff(found.firsts))
    # Shuffled stretches make chains that switch language as often as not.
    starts = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(found.firsts, found.firsts[1:])])
    ends = np.minimum(starts + STRETCH, found.firsts[np.searchsorted(found.firsts, starts, side="right")])
    order = np.random.default_rng(0).permutation(len(starts))
    run = np.concatenate([np.arange(starts[i], ends[i]) for i in order])
    size = -(-len(run) // CHAIN) * CHAIN
    real = (np.arange(size) < len(run)).reshape(-1, CHAIN)
    chain = np.pad(run, (0, size - len(run))).reshape(-1, CHAIN)
    truth = np.eye(len(languages))[own[chain]]
    seen = np.einsum("cti,ctj->ij", truth[:, :-1] * real[:, 1:, None], truth[:, 1:])
    # Languages with fewer texts weigh as much as the others.
    share = 1.0 / np.maximum(1, np.bincount(own, minlength=len(languages)))
    weight = (share * len(run) / len(languages))[own[chain]] * real

    emissions = np.zeros((1 << words.FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    squares, move_squares = np.full(emissions.shape, 1e-6, np.float32), np.full(transitions.shape, 1e-6)
    used = np.unique(features)
    for _ in range(STEPS):
        scores = emissions[features].sum(axis=1)[codes[chain]].astype(np.float64)
        likely, moves = word_probabilities(scores, real, transitions, count_moves=True)
        missing = (truth - likely) * weight[..., None] / len(run)
        for k in range(len(languages)):
            per_word = np.bincount(codes[chain].ravel(), missing[..., k].ravel(), len(features))
            change = np.bincount(features.ravel(), np.repeat(per_word, features.shape[1]), len(emissions))[used]
            change -= 1e-7 * emissions[used, k]
            squares[used, k] += change**2
            emissions[used, k] += 0.2 * change / np.sqrt(squares[used, k])
        change = (seen - moves) / len(run)
        move_squares += change**2
        transitions += 0.2 * change / np.sqrt(move_squares)
    return Model(languages, emissions, transitions)


def _label(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of its language and that language's share of the words."""
    found = words.words_of(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    counts = np.diff(found.firsts)
    if len(found.places):
        codes, features = words.distinct_features(found, **FEATURES)
        by_word = np.zeros((len(features), len(model.languages)), np.float32)
        for column in features.T:
            by_word += model.emissions[column]
        chains = -(-counts // CHAIN)
        text = np.repeat(np.arange(len(counts)), chains)
        at = (np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains)) * CHAIN
        index = (found.firsts[text] + at)[:, None] + np.arange(CHAIN)
        real = index < found.firsts[text + 1][:, None]
        scores = by_word[codes[np.minimum(index, len(codes) - 1)]]
        likely, _ = word_probabilities(scores, real, model.transitions.astype(np.float32))
        summed = (likely * real[..., None]).sum(axis=1)
        for k in range(len(model.languages)):
            shares[:, k] = np.bincount(text, summed[:, k], len(texts))
    shares /= np.maximum(1, counts)[:, None]
    best = shares.argmax(axis=1)
    return best, np.clip(shares[np.arange(len(texts)), best], 0.0, 1.0)


def _named(texts: pa.Array, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if model is not None:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, share = _label(texts, model)
        names[known] = np.array(model.languages, object)[best[known]]
        scores[known] = share[known]
    return names, scores


def _predict(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text"), words.SLICE_BYTES):
            names, scores = _named(texts, model)
            columns = [batch.column("doc_id").slice(at, len(texts)), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score"])
            at += len(texts)


def _keep(batches: Iterator[pa.RecordBatch], model: Model | None, place: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column(place).cast(pa.string()), words.SLICE_BYTES):
            names, scores = _named(texts, model)
            keep = (names != UNDETERMINED) & (scores >= LEAST_SHARE)
            yield batch.slice(at, len(texts)).filter(pa.array(keep.astype(bool)))
            at += len(texts)


def learn_languages(labelled: DataFrame) -> Model | None:
    """Train on a bounded random sample of the labelled rows (text, lang); null languages are left out."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("string").alias("text"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    # Words of every text from a place that its own hash picks.
    split = F.split("text", r"\s+")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.size("words") - WORDS_PER_TEXT)).cast("int") + 1
    sample = (
        rows.sampleBy("lang", {k: min(1.0, TEXTS_PER_LANGUAGE / n) for k, n in counts.items()}, seed=7)
        .withColumn("words", split)
        .select("lang", F.array_join(F.slice("words", start, F.lit(WORDS_PER_TEXT)), " ").alias("text"))
        .toPandas()
    )
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(documents: DataFrame, model: Model | None) -> DataFrame:
    """The language of all documents (doc_id, text): doc_id, lang_pred, score (its share of the words)."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _predict(batches, model), SCHEMA)


def keep_identified(documents: DataFrame, model: Model | None) -> DataFrame:
    """The documents in one of the learned languages, with all their columns.

    Texts without a letter go, and those of which no language has LEAST_SHARE. Without a model nothing
    can be told, and all documents stay.
    """
    if model is None:
        return documents
    place = documents.columns.index("text")
    return documents.mapInArrow(lambda batches: _keep(batches, model, place), documents.schema)


def held_out() -> Column:
    """A quarter of the documents, never learned from: crc32 of the doc_id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of the documents table, learning from three quarters of its labels."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    model = learn_languages(documents.filter(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
