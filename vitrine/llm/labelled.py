"""Labelled documents for the models that are trained on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_statistics import COUNTS, count_texts, features

MAX_LABELLED = 20_000


def labelled_features(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and quality (0 or 1) of at most ``limit`` labelled documents, picked by hash.

    The bound makes both the broadcast of labels and the driver's share independent of the
    corpus. Labels that are null or name no document are left out before the choice.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .join(docs.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = count_texts(texts).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", *COUNTS, "quality").toPandas()
    return features(rows[COUNTS].to_numpy(np.int64).reshape(-1, len(COUNTS))), rows["quality"].to_numpy(np.int64)
