"""Toxicity of a text: averaged subword embeddings with a linear softmax, trained jointly.

A text is the weighted average of the embeddings of its character n-grams, so a misspelt word
still shares most of its vectors with the right one.  N-grams count more the fewer documents
hold them, by frequencies over all documents.  Embeddings and output layer learn together on a
bounded sample.  A part of it is kept back to set the point where the score is one half.

The softmax is linear in the average, so after training each n-gram is worth one number, and
scoring a whole text is a single weighted mean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.char_ngrams import CharNgrams, inverse_frequencies, labelled_sample, sparse_counts
from streamlake.llm.tables import ready
from streamlake.llm.words import slices

SIZES, BITS = (4, 5), 17
DIMENSIONS = 8
# Documents to learn from for each label.
SAMPLE_PER_LABEL = 2500
# An n-gram in this many documents of the sample gets half of its weight, rarer ones less.
HALF_TRUSTED = 4
PASSES = 3
EMBEDDING_RATE, OUTPUT_RATE, BIAS_RATE = 0.5, 0.1, 0.05
KEPT_BACK = 5


def _bag(slots: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = counts * weight[slots]
    return slots, (weights / max(weights.sum(), 1e-9)).astype(np.float32)


def _train(examples: list, slots: int) -> tuple[np.ndarray, float]:
    """Worth of each slot and bias: the log odds of label 1 are linear in them."""
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 1 / DIMENSIONS, (slots, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    embedding_squares, output_squares = np.full(slots, 1e-6), np.full((DIMENSIONS, 2), 1e-6)
    for _ in range(PASSES):
        for i in random.permutation(len(examples)):
            label, at, weights = examples[i]
            average = weights @ embeddings[at]
            error = average @ output + bias
            error = np.exp(error - error.max())
            error /= error.sum()
            error[label] -= 1
            step, back = np.outer(average, error), np.outer(weights, output @ error)
            output_squares += step**2
            output -= OUTPUT_RATE * step / np.sqrt(output_squares)
            bias -= BIAS_RATE * error
            embedding_squares[at] += (back**2).mean(axis=1)
            embeddings[at] -= EMBEDDING_RATE * back / np.sqrt(embedding_squares[at])[:, None]
    return embeddings @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def _middle(odds: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> float:
    """The log odds that part the kept-back labels with the fewest errors, labels weighed by their shares."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.sort(odds)
    cuts = np.concatenate([[order[0] - 1], (order[1:] + order[:-1]) / 2, [order[-1] + 1]])
    missed = np.searchsorted(np.sort(odds[labels == 1]), cuts) / labels.sum()
    alarmed = 1 - np.searchsorted(np.sort(odds[labels == 0]), cuts) / (labels == 0).sum()
    errors = missed * shares[1] + alarmed * shares[0]
    return float(np.median(cuts[errors <= errors.min() + 1e-12]))


def fit_toxicity(labelled: DataFrame, docs: DataFrame) -> tuple[np.ndarray, float, float]:
    """(table of each slot's worth and weight, bias, share of label 1), from ids with a ``label`` of 0 or 1."""
    idf = inverse_frequencies(docs, SIZES, BITS)
    counted = dict(labelled.groupBy("label").count().collect())  # two labels
    shares = np.array([counted.get(0, 0), counted.get(1, 0)]) / max(1, sum(counted.values()))
    sample = labelled_sample(labelled, SAMPLE_PER_LABEL, 2 * SAMPLE_PER_LABEL)
    # The sample's size is bounded by its parameters.
    rows = sparse_counts(docs.join(F.broadcast(sample), "doc_id"), SIZES, BITS)
    seen = np.zeros(1 << BITS, dtype=np.int64)
    for _, slots, _ in rows:
        seen[slots] += 1
    weight = idf * seen / (seen + HALF_TRUSTED)
    examples = [(int(label), *_bag(slots, counts, weight)) for label, slots, counts in rows]
    del rows
    worth, bias = _train([e for i, e in enumerate(examples) if i % KEPT_BACK], 1 << BITS)
    kept = examples[::KEPT_BACK]
    odds = np.array([weights @ worth[at] + bias for _, at, weights in kept])
    bias -= _middle(odds, np.array([label for label, _, _ in kept]), shares)
    return np.stack([worth * weight, weight], axis=1), bias, float(shares[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 (a column of that name is replaced).

    ``labelled`` has doc_id and label (0 or 1) of the rows to learn from.  A text without
    any known n-gram, such as a null or empty one, gets the share of label 1 among the labels.
    Repeated rows get equal scores, and long texts are read to their end.
    """
    ready(docs)
    table, bias, share = fit_toxicity(labelled, docs.select("doc_id", "text"))
    model = docs.sparkSession.sparkContext.broadcast(table)

    def predict(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.float64())]
        for batch in slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            sums = CharNgrams(batch.column("text")).mean_weights(SIZES, BITS, model.value)
            odds = sums[:, 0] / np.maximum(sums[:, 1], 1e-9) + bias
            parts.append(pa.array(np.where(sums[:, 1] > 0, 1 / (1 + np.exp(-np.clip(odds, -50, 50))), share)))
        return pa.concat_arrays(parts)

    return docs.withColumn("score", F.arrow_udf(predict, "double")("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id is not null and toxic in (0, 1)").where(~held_out)
    scored = score_toxicity(docs, labels.groupBy("doc_id").agg(F.max("toxic").alias("label")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
