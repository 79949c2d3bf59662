"""Language identification in two steps: first the language family, then the language within it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.words import map_batches, utf8

UNDETERMINED = "und"

#: Closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "semitic": ("ar", "he", "am", "mt"),
    "uralic": ("fi", "et", "hu"),
}
FEATURES = 1 << 12
#: Labelled texts per language, at most, that the classifiers are fitted on.
TRAIN_TEXTS = 500
#: Texts below this score are in no language that the model knows.
LEAST_SCORE = 0.3


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: bytes) -> np.ndarray:
    """Hashed counts of a text's byte pairs and triples, dampened and of length one."""
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    pairs = data[:-1] << 8 | data[1:]
    triples = pairs[:-1] << 8 | data[2:]
    slots = (np.concatenate((pairs, triples)) * np.uint32(2654435761)) >> np.uint32(32 - 12)
    counts = np.sqrt(np.bincount(slots, minlength=FEATURES)).astype(np.float32)
    return counts / max(np.sqrt(counts @ counts), 1e-9)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def fit_linear(rows: np.ndarray, positive: np.ndarray, strength: float = 100.0, steps: int = 100) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, both classes weighing the same."""
    signs = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = momentum = np.zeros(rows.shape[1], np.float32)
    rate = 1 / (1 + 2 * strength)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (rows @ momentum))
        stepped = momentum - rate * (momentum - 2 * strength * ((share * slack * signs) @ rows))
        momentum = stepped + step / (step + 3) * (stepped - weights)
        weights = stepped
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and a separator for every two families and every two languages of one."""

    families: dict[str, tuple[str, ...]]
    separators: dict[tuple[str, str], np.ndarray]

    def choose(self, row: np.ndarray, names: tuple[str, ...]) -> tuple[str, float]:
        """The name that wins most one-versus-one decisions, then by margin; its confidence from 0.5 to 1."""
        margins = {name: [] for name in names}
        for a, b in combinations(names, 2):
            margin = float(row @ self.separators[a, b])
            margins[a].append(margin)
            margins[b].append(-margin)
        won = max(names, key=lambda name: (sum(m > 0 for m in margins[name]), sum(margins[name])))
        return won, 1 / (1 + np.exp(-4 * max(0.0, min(margins[won], default=1.0))))

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language of a text and a score from 0 to 1; undetermined with score 0 without a letter."""
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        row = features(text)
        group, sure = self.choose(row, tuple(self.families))
        language, surer = self.choose(row, self.families[group])
        return language, float(sure * surer)


def fit(labelled: DataFrame, texts_per_language: int = TRAIN_TEXTS) -> LanguageModel:
    """Fit on different texts with a lang, of each language at most ``texts_per_language``, chosen by their hash.

    Only their feature vectors, of fixed size, reach the driver.  Rows without a lang or a letter are not
    used; without any row left the model finds every text undetermined.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [features(text).astype(np.float16).tobytes() if has_letter(text) else None for text in utf8(batch.column(2))]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["lang", "order", "row"])

    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    keyed = usable.select("lang", F.xxhash64("text").alias("order"), "text")
    near = F.lit(False)
    for lang, n in keyed.groupBy("lang").agg(F.approx_count_distinct("order", 0.02)).collect():
        bound = min(1.0, (1.2 * texts_per_language + 50) / n) * 2**64 - 2**63
        near = near | ((F.col("lang") == lang) & (F.col("order") <= F.lit(int(min(bound, 2**63 - 1)))))
    texts = keyed.where(near).groupBy("lang", "order").agg(F.first("text").alias("text"))
    sample = map_batches(texts, run, "lang string, order long, row binary").where("row is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    by_language: dict[str, list[bytes]] = {}
    for r in sample.withColumn("place", place).where(F.col("place") <= texts_per_language).collect():
        by_language.setdefault(r.lang, []).append(r.row)
    return fit_rows({lang: np.frombuffer(b"".join(rows), np.float16).reshape(-1, FEATURES).astype(np.float32) for lang, rows in by_language.items()})


def fit_rows(rows: dict[str, np.ndarray]) -> LanguageModel:
    """Fit all separators from the feature vectors of each language."""
    families: dict[str, tuple[str, ...]] = {}
    for language in sorted(rows):
        families[family(language)] = (*families.get(family(language), ()), language)
    grouped = {name: np.concatenate([rows[x] for x in members]) for name, members in families.items()}
    pairs = [(a, b, grouped) for a, b in combinations(families, 2)]
    pairs += [(a, b, rows) for members in families.values() for a, b in combinations(members, 2)]
    separators = {
        (a, b): fit_linear(np.concatenate((of[a], of[b])), np.arange(len(of[a]) + len(of[b])) < len(of[a]))
        for a, b, of in pairs
    }
    return LanguageModel(families, separators)


def predictor(model: LanguageModel):
    """A column function from texts to their (lang_pred, score)."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict((text or "").encode()) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs``, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0.  Repeated rows stay repeated.
    """
    return docs.select("doc_id", predictor(model)("text").alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language is determined with at least ``least_score``."""
    found = predictor(model)(docs["text"])
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least_score))
