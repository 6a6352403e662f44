"""Language of a text: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all documents.  The model is fitted on a bounded sample
by follow-the-regularised-leader: each weight keeps the sum of its gradients and has a closed
form in which the L1 penalty sets weak n-grams to exactly zero and the L2 penalty shrinks the
rest.  A part of the sample is kept back to fit one temperature, so that scores are probabilities.
Scoring adds up one weight for each n-gram of the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.char_ngrams import CharNgrams, inverse_frequencies, labelled_sample, sparse_counts
from streamlake.llm.tables import ready
from streamlake.llm.words import slices

SIZES, BITS = (1, 2, 3), 14
# Documents to learn from: for each language, and in all.
SAMPLE_PER_LANGUAGE, SAMPLE = 1000, 8000
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.5, 0.1
PASSES = 3
# Share of the sample kept back for the temperature, as one row in so many.
KEPT_BACK = 5
# N-gram frequencies are read as percentages, which keeps weights near one.
SCALE = 100.0
UNDETERMINED = "und"


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Weights (feature, class) under elastic-net penalties, updated one example at a time."""

    def __init__(self, features: int, classes: int):
        self.pull = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        pull, squares = self.pull[at], self.squares[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares)) / RATE + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        grown = self.squares[at] + gradient**2
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[at])) / RATE * weights
        self.squares[at] = grown


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the kept-back labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, weight of each n-gram slot, bias), from rows (doc_id, text, label)."""
    idf = inverse_frequencies(labelled, SIZES, BITS)
    rows = sparse_counts(labelled_sample(labelled, SAMPLE_PER_LANGUAGE, SAMPLE), SIZES, BITS)
    languages = sorted({label for label, _, _ in rows})
    bias = 1 << BITS
    examples = [
        (np.append(slots, bias), np.append(SCALE * idf[slots] * counts / max(counts.sum(), 1), 1.0), languages.index(label))
        for label, slots, counts in rows
    ]
    model = FollowTheLeader(bias + 1, len(languages))
    order = np.random.default_rng(0)
    learned = [e for i, e in enumerate(examples) if i % KEPT_BACK]
    for _ in range(PASSES):
        for i in order.permutation(len(learned)):
            model.learn(*learned[i])
    weights = model.weights()
    kept = examples[::KEPT_BACK]
    logits = np.array([values @ weights[at] for at, values, _ in kept]).reshape(len(kept), len(languages))
    weights = weights / _temperature(logits, np.array([label for _, _, label in kept], dtype=int))
    return languages, SCALE * idf[:, None] * weights[:bias], weights[bias]


def identify_languages(docs: DataFrame, label: Column, learn: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability (columns of those names are replaced).

    The model learns from rows where ``learn`` holds and ``label`` isn't null.  A null text, or one
    without a letter, is ``und`` with score 0, as is every text if there is nothing to learn from.
    Repeated rows get equal answers, and long texts are read to their end.
    """
    ready(docs)
    labelled = docs.where(learn & label.isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", label.alias("label"))
    languages, weights, bias = fit_languages(labelled)
    model = docs.sparkSession.sparkContext.broadcast((np.array(languages, dtype=object), weights, bias))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        names, table, start = model.value
        parts = [pa.array([], kind)]
        for batch in slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            chances = _softmax(CharNgrams(batch.column("text")).mean_weights(SIZES, BITS, table) + start)
            best = chances.argmax(axis=1)
            parts.append(pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(chances.max(axis=1))], fields=list(kind)))
        return pa.concat_arrays(parts)

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = F.arrow_udf(predict, "lang string, score double")("text") if languages else F.lit(None).cast("struct<lang:string,score:double>")
    guessed = docs.withColumn("lang_pred", guess)
    return guessed.withColumn("score", F.when(has_letter, F.coalesce("lang_pred.score", F.lit(0.0))).otherwise(0.0)).withColumn(
        "lang_pred", F.when(has_letter, F.coalesce("lang_pred.lang", F.lit(UNDETERMINED))).otherwise(UNDETERMINED)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the ids is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = F.col("doc_id").isNotNull() & ~held_out
    return identify_languages(docs, F.col("lang"), known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
