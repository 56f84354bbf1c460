"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, col

from wardway.llm import frames


def training_sample(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], sample_per_class: int
) -> DataFrame:
    """Sample labelled documents, returning ``doc_id``, ``text`` and the binary ``label_cols``.

    Takes at most ``sample_per_class`` positives (any label is 1), and likewise for negatives.
    Labels with a null id or no matching document are dropped. Duplicate labels for an id are merged
    by taking the maximum, and the id is dropped if any label is still null. If an id has multiple
    texts, the minimum is used.
    """
    merged_labels = (
        labels.groupBy(frames.document_id())
        .agg(*[F.max(col(name).cast("int")).alias(name) for name in label_cols])
        .dropna()
        .withColumn("_positive", array_max(array(*label_cols)) > 0)
    )
    sampled_labels = frames.sample_classes(
        merged_labels, "_positive", sample_per_class
    ).drop("_positive")
    # Sampling first bounds the number of ids, so broadcast them to avoid shuffling the corpus.
    rows = docs.select(frames.document_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return rows.groupBy("doc_id", *label_cols).agg(F.min("text").alias("text"))
