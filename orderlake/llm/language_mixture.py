"""Languages of a text as a mixture, inferred by expectation maximisation.

Each language gives every word a likelihood from its character n-grams. A text is
a mixture: each of its words comes from one of a few languages. Expectation
maximisation estimates the proportions. Languages enter the set one at a time,
the most present first, as long as the likelihood gains more than a penalty for
one more proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrow_text import text_slices, texts
from orderlake.llm.subwords import WordTable, subwords
from orderlake.llm.training_rows import sample_by_class

_SIZES = (1, 2, 3)
_BITS = 16
_FLOOR = 1e-6  # least chance of a word in any language, so that one odd word decides nothing
_STEPS = 5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``log_chance`` holds for each n-gram size, bucket and language a log probability."""

    languages: list[str]
    log_chance: dict[int, np.ndarray]

    def word_chances(self, words: list[str]) -> np.ndarray:
        """Relative likelihood of each word (rows) in each language, the best being 1."""
        starts, grams = subwords(words, _SIZES, _BITS)
        total = np.zeros((len(words), len(self.languages)))
        for size, (bucket, inside) in zip(_SIZES, grams, strict=True):
            part = np.where(inside[:, None], self.log_chance[size][bucket], 0)
            total += np.add.reduceat(part, starts) / len(_SIZES)
        return np.maximum(np.exp(total - total.max(1, keepdims=True)), _FLOOR)


def words_of(text: str) -> list[str]:
    """Lower-case words of a text as the model reads them."""
    return text.lower().split()


def train(batch: list[str], langs: list[str]) -> LanguageModel:
    """N-gram probabilities of each language, smoothed by one half."""
    languages = sorted(set(langs))
    counts = {n: np.full((1 << _BITS, len(languages)), 0.5) for n in _SIZES}
    for i, language in enumerate(languages):
        own = (text for text, lang in zip(batch, langs, strict=True) if lang == language)
        words, times = np.unique(list(chain.from_iterable(map(words_of, own))) or [""], return_counts=True)
        starts, grams = subwords(list(words), _SIZES, _BITS)
        for size, (bucket, inside) in zip(_SIZES, grams, strict=True):
            word = np.searchsorted(starts, np.flatnonzero(inside), side="right") - 1
            counts[size][:, i] += np.bincount(bucket[inside], times[word], 1 << _BITS)
    return LanguageModel(languages, {n: np.log(c / c.sum(0)).astype(np.float32) for n, c in counts.items()})


def fit(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1000
) -> LanguageModel:
    """Train on texts of known language, about ``per_language`` of each at most.

    Rows with a null id, text or language are left out.
    """
    usable = labelled.select("doc_id", F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = sample_by_class(usable.dropna(), "lang", "doc_id", per_language)
    rows = chosen.toPandas()
    return train(list(rows["text"]), list(rows["lang"]))


def _mixtures(chances: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Language proportions of each text from its words' chances; texts are not empty."""
    starts = np.concatenate([[0], ends[:-1]])
    number = ends - starts

    def likelihood(mix: np.ndarray, words: np.ndarray, first: np.ndarray, many: np.ndarray):
        """Proportions after some steps, and the log likelihood they have."""
        for _ in range(_STEPS):
            joint = words * np.repeat(mix, many, axis=0)
            mix = np.add.reduceat(joint / joint.sum(1, keepdims=True), first) / many[:, None]
        joint = (words * np.repeat(mix, many, axis=0)).sum(1)
        return mix, np.add.reduceat(np.log(np.maximum(joint, 1e-30)), first)

    alone = np.add.reduceat(np.log(chances), starts)
    languages = chances.shape[1]
    best = np.eye(languages)[alone.argmax(1)]
    reached = alone.max(1)
    free, _ = likelihood(np.full((len(ends), languages), 1 / languages), chances, starts, number)
    rank = np.argsort(np.argsort(-free, axis=1, kind="stable"), axis=1)
    active = np.arange(len(ends))
    for size in range(2, languages + 1):
        words = chances[np.repeat(np.isin(np.arange(len(ends)), active), number)]
        many = number[active]
        begin = np.where(rank[active] < size, free[active] + 1e-3, 0)
        mix, value = likelihood(
            begin / begin.sum(1, keepdims=True), words, np.cumsum(many) - many, many
        )
        better = value - reached[active] > 2 + np.log(many)
        active = active[better]
        best[active], reached[active] = mix[better], value[better]
        if not len(active):
            break
    return best


def predict(batch: list[str], model: LanguageModel, table: WordTable) -> np.ndarray:
    """Language proportions of each text; all zero where a text has no letter."""
    split = [words_of(text) if any(map(str.isalpha, text)) else [] for text in batch]
    number = np.fromiter(map(len, split), np.int64, len(split))
    mixes = np.zeros((len(batch), len(model.languages)))
    if number.any() and model.languages:
        ids = table.rows(list(chain.from_iterable(split)))
        mixes[number > 0] = _mixtures(table.values[ids], np.cumsum(number[number > 0]))
    return mixes


def detect_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every row: the id column, ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language found to its share of the words; ``lang_pred``
    has the largest share, ``score``, and ties go to the first in order of name.
    Texts that are null or have no letter get ``und``, score 0 and an empty map.
    Repeated rows get equal results, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.word_chances, len(model.languages))
        for part in text_slices(batches):
            mixes = predict(texts(part), model, table)
            top = mixes.argmax(1) if model.languages else np.zeros(len(mixes), int)
            known = mixes.any(1)
            found = pd.DataFrame({
                "lang_pred": [model.languages[i] if k else UNKNOWN for i, k in zip(top, known, strict=True)],
                "score": np.where(known, mixes.max(1, initial=0), 0.0).clip(0, 1),
            })
            shares = pa.array(
                [[(model.languages[i], float(mix[i])) for i in np.flatnonzero(mix)] for mix in mixes],
                pa.map_(pa.string(), pa.float64()),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(found["lang_pred"], pa.string()), pa.array(found["score"]), shares],
                ["id", "lang_pred", "score", "languages"],
            )

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(
        run, f"id {kind}, lang_pred string, score double, languages map<string,double>"
    ).withColumnRenamed("id", id_col)
