"""Document quality from supervised subword embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercurio.llm.subwords import SubwordModel, labelled_features, score, train


def fit_quality(labelled: DataFrame, max_docs: int = 2000, text_col: str = "text", label_col: str = "quality",
                key_col: str = "doc_id") -> SubwordModel:
    """Learn the labels 0 and 1 from at most ``max_docs`` labelled documents; other labels are left out."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    return train(labelled_features(rows, max_docs, repeats=True), repeats=True)


def score_quality(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (probability of label 1) and ``predicted`` (1 from 0.5 on).

    NULL texts are scored as empty ones. If only one label was seen it is always
    predicted; without labels every score is 0.5. Repeated rows and NULL ids stay.
    """
    if "1" in model.classes:
        good = F.element_at("probs", model.classes.index("1") + 1)
    else:
        good = F.lit(0.0 if "0" in model.classes else 0.5)
    good = F.least(F.lit(1.0), good.cast("double"))
    return score(docs, model, id_col, text_col).select(
        F.col("_id").alias(id_col), good.alias("score"), (good >= 0.5).cast("int").alias("predicted"))
