"""Language identification with averaged subword embeddings and calibrated rejection.

The classifier only tells the learned languages from each other. Whether a text is in any
of them shows in how familiar its subwords are: the average logarithm of how much more
often than by chance they occur in the labelled texts of a language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mercurio.llm.subwords import BUCKETS, SubwordModel, fit_in_task, score, softmax, train

UNDETERMINED = "und"


class FamiliarityModel(SubwordModel):
    """A classifier whose table also holds each bucket's familiarity, one more column for each class."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One probability for each class, and the familiarity with the closest one."""
        both, n = self.logits(texts), len(self.classes)
        return np.column_stack([softmax(both[:, :n] / self.temperature), both[:, n:].max(axis=1)])


@dataclass
class LanguageModel:
    subwords: FamiliarityModel
    threshold: float  # calibrated familiarity below which a text is rejected


def familiarity(rows: list, classes: list) -> np.ndarray:
    """Logarithm of how much more often than by chance each bucket occurs in each class."""
    out = np.zeros((BUCKETS + 1, len(classes)))
    for n, name in enumerate(classes):
        own = [(at, share) for label, at, share in rows if label == name]
        for at, share in own:
            out[at, n] += share
        # A few texts say little about subwords they lack.
        doubt = max(4, len(own) / 100)
        out[:, n] = np.log((out[:, n] * BUCKETS + doubt) / (len(own) + doubt))
    return out


def fit_language(labelled: DataFrame, max_docs: int = 2000, lost: float = 0.001, text_col: str = "text",
                 lang_col: str = "lang", key_col: str = "doc_id") -> LanguageModel:
    """Learn languages from at most ``max_docs`` labelled documents.

    The threshold is the familiarity that all but a share ``lost`` of the last fifth of the
    sample reach, which is held out from learning. It is never below chance, so odd rows in
    the sample don't let unknown text pass, nor above half the usual familiarity, as a small
    sample shows no unusual texts. Rows without
    text or language are left out; without any labelled row everything is undetermined.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(key_col).alias("key"), F.lower(text_col).alias("text"), F.col(lang_col).alias("label"))
    return fit_in_task(rows, max_docs, False, lambda found: _fit(found, lost))


def _fit(rows: list, lost: float) -> LanguageModel:
    model = train(rows, repeats=False)
    cut = len(rows) * 4 // 5 if len(rows) >= 50 else len(rows)
    known = familiarity(rows[:cut], model.classes)
    both = FamiliarityModel(np.column_stack([model.table, known]), np.append(model.bias, np.zeros(len(model.classes))),
                            model.classes, model.repeats, model.temperature)
    held = [(share @ known[at]).max() for _, at, share in rows[cut:] or rows]
    return LanguageModel(both, max(0.0, min(float(np.quantile(held, lost)), float(np.median(held)) / 2)) if held else 0.0)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are NULL or have no letter are ``und`` with score 0 and rejected; others get
    the likeliest language, rejected if they are less familiar than the model's threshold.
    Repeated rows and NULL ids stay. ``keep`` names further columns to return.
    """
    classes = F.array(*[F.lit(c).cast("string") for c in model.subwords.classes])
    source = docs.withColumn("_letters", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))).withColumn(
        text_col, F.lower(text_col))
    count = len(model.subwords.classes)
    best = F.array_max(F.slice("probs", 1, count))
    known = F.col("_letters") & F.lit(model.subwords.classes != [None])
    return score(source, model.subwords, id_col, text_col, ("_letters", *keep)).select(
        F.col("_id").alias(id_col), *keep,
        F.when(known, F.element_at(classes, F.array_position("probs", best).cast("int"))).otherwise(F.lit(UNDETERMINED)).alias("lang_pred"),
        F.when(known, best).otherwise(F.lit(0.0)).alias("score"),
        F.when(known, F.element_at("probs", count + 1) < model.threshold).otherwise(F.lit(True)).alias("rejected"))
