"""Toxicity scoring with a convolutional classifier and per-language calibrated thresholds.

The classifier is trained on a bounded sample of the labelled documents and then scores the full
text of every document. Scores depend only on the text. The language only selects the threshold,
which is calibrated in Spark on all labelled documents.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from rosterloom.llm import text_cnn
from rosterloom.llm.arrays import term_hashes
from rosterloom.llm.batches import Batches, map_batches, split_batches
from rosterloom.llm.frames import (
    KEY,
    select_keyed_rows,
    document_key,
    to_doc_id,
    materialize,
    to_valid_utf8,
)

MAX_TRAINING_ROWS = 50_000
MAX_TRAINING_BYTES = 32 << 20
_THRESHOLD_STEPS = 100
# Moving a threshold from 0.5 to 0 or 1 must eliminate this many errors, which prevents overfitting
# to a few labelled documents.
_THRESHOLD_REGULARIZATION = 4


def _get_known_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    label = F.max((col("toxic").cast("int") != 0).cast("int")).alias("label")
    return valid_df.groupBy(col("doc_id").alias("doc")).agg(label)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> text_cnn.Weights:
    """Train on up to ``max_rows`` untruncated labelled documents totalling at most ``max_bytes``.

    Sampling is hash-based, so it is independent of row order and partitioning. ``labels`` has
    ``doc_id`` and ``toxic`` columns; rows with a null in either are ignored, and conflicting labels
    resolve to toxic. With no labels, every text gets the same score below 0.5.
    """
    texts_df = docs.select(*document_key(), to_valid_utf8())
    sizes_df = texts_df.select(*KEY, octet_length("text").alias("size")).distinct()
    labelled_df = sizes_df.filter(col("size") <= max_bytes).join(
        _get_known_labels(labels), "doc"
    )
    sample_keys = labelled_df.orderBy(xxhash64(*KEY), *KEY).limit(max_rows).toArrow()
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )

    sample_keys_df = broadcast(
        docs.sparkSession.createDataFrame(sample_keys.drop_columns("size"))
    )
    sample = texts_df.join(sample_keys_df, KEY).dropDuplicates(KEY).toArrow()
    terms = []
    for batch in split_batches(sample.to_batches(), "text"):
        hashes, offsets = term_hashes(batch["text"])
        terms += np.split(hashes, offsets[1:-1])
    order = np.lexsort([sample[name].to_numpy() for name in KEY])
    return text_cnn.train([terms[i] for i in order], sample["label"].to_numpy()[order])


def score_documents(docs: DataFrame, weights: text_cnn.Weights) -> DataFrame:
    """Return each row's key, ``lang`` and ``score`` in [0, 1].

    The broadcast weights have a fixed size of 32 MB.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            scores = text_cnn.predict(
                broadcast_weights.value, term_hashes(batch["text"])
            )
            yield [*batch.select([*KEY, "lang"]).columns, scores]

    texts_df = docs.select(*document_key(), "lang", to_valid_utf8())
    return map_batches(
        texts_df, score_batches, "doc bigint, version int, lang string, score double"
    )


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the ``threshold``, in steps of 0.01, minimizing regularized error per labelled ``lang``."""
    num_steps = _THRESHOLD_STEPS
    step = (floor(col("score") * num_steps) + 1).alias("step")
    # Raising the threshold past a score adds one error for a toxic document and removes one otherwise.
    error_deltas_df = (
        scores.join(_get_known_labels(labels), "doc")
        .groupBy("lang", step)
        .agg(F.sum(2 * col("label") - 1).alias("change"))
    )
    grid_df = error_deltas_df.select("lang").distinct()
    grid_df = grid_df.select(
        "lang", explode(sequence(lit(1), lit(num_steps - 1))), lit(0)
    )
    errors = F.sum("change").over(Window.partitionBy("lang").orderBy("step"))
    cost = (
        errors
        + _THRESHOLD_REGULARIZATION * F.abs(2 * col("step") - num_steps) / num_steps
    )
    return (
        error_deltas_df.union(grid_df)
        .filter(col("step") < num_steps)
        .withColumn("cost", cost)
        .groupBy("lang")
        .agg((min_by("step", struct("cost", "step")) / num_steps).alias("threshold"))
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, **sample_limits: int
) -> DataFrame:
    """Train the classifier, score the documents and apply calibrated thresholds.

    Returns one row per input row: ``doc_id``, ``score``, the ``threshold`` for its ``lang``,
    ``rejected``, and ``version``, which distinguishes rows with the same ID. Null text is scored as
    empty. Null or unlabelled languages use a threshold of 0.5. See :func:`fit_classifier` for the
    label format and sample limits.
    """
    scores_df = materialize(
        score_documents(docs, fit_classifier(docs, labels, **sample_limits))
    )
    # Materialize so that Spark knows the size: it can broadcast the thresholds when there are few
    # languages, or split skewed partitions when there are many.
    thresholds_df = materialize(calibrate_thresholds(scores_df, labels))
    threshold = coalesce("threshold", lit(0.5))
    return scores_df.join(thresholds_df, "lang", "left").select(
        to_doc_id("doc").alias("doc_id"),
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
        "version",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **sample_limits: int) -> DataFrame:
    """Drop the rows rejected by :func:`classify_toxicity`, preserving all columns."""
    accepted_df = classify_toxicity(docs, labels, **sample_limits).filter(
        "NOT rejected"
    )
    return select_keyed_rows(docs, accepted_df).select("row.*")
