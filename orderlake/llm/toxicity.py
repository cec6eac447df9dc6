"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a text's
vector the mean over its words, and a linear softmax gives the class. Vectors and
softmax are trained together, so a misspelling that the model never saw shares
most n-grams, and so most of its vector, with the word it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrow_text import text_slices, texts
from orderlake.llm.subwords import WordTable, subwords
from orderlake.llm.training_rows import sample_by_class

_SIZES = (3, 4, 5)
_BITS = 15
_SLICE = 1 << 20
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words_of(text: str) -> list[str]:
    """Lower-case words of a text as the model reads them."""
    return text.lower().split()


def _bare(words: list[str]) -> list[str]:
    return [word.strip(_MARKS) for word in words]


@dataclass
class ToxicityModel:
    """``weights`` holds each n-gram's part of the logit of the toxic class."""

    weights: np.ndarray
    bias: float

    def word_logits(self, words: list[str]) -> np.ndarray:
        """Mean n-gram weight of each word, as a column."""
        starts, grams = subwords(_bare(words), _SIZES, _BITS)
        total = number = 0
        for bucket, inside in grams:
            total = total + np.add.reduceat(np.where(inside, self.weights[bucket], 0), starts)
            number = number + np.add.reduceat(inside.astype(np.float32), starts)
        return (total / np.maximum(number, 1))[:, None]


def _bags(batch: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and weights of each text's averaged n-gram bag.

    The weights sum to 1; each bag ends with a bucket of no weight, so none is empty.
    """
    split = [words_of(text) for text in batch]
    vocabulary = sorted({word for words in split for word in words}) or [""]
    starts, grams = subwords(_bare(vocabulary), _SIZES, _BITS)
    found = [(np.flatnonzero(inside), bucket[inside]) for bucket, inside in grams]
    word = np.searchsorted(starts, np.concatenate([at for at, _ in found]), side="right") - 1
    bucket = np.concatenate([b for _, b in found])[np.argsort(word, kind="stable")]
    number = np.bincount(word, minlength=len(vocabulary))
    first = np.cumsum(number) - number
    row = {word: i for i, word in enumerate(vocabulary)}
    bags = []
    for words in split:
        ids = np.fromiter((row[w] for w in words), np.int64, len(words))
        many = number[ids]
        places = np.repeat(first[ids] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        weights = np.repeat(1 / (len(words) or 1) / np.maximum(many, 1), many)
        buckets, group = np.unique(bucket[places], return_inverse=True)
        weights = np.bincount(group, weights, len(buckets)).astype(np.float32)
        bags.append((np.append(buckets, 0).astype(np.int32), np.append(weights, np.float32(0))))
    return bags


def _excerpts(batch: list[str], random: np.random.Generator, each: int = 12) -> list[str]:
    """Some short runs of words from each text."""
    short = []
    for words in map(words_of, batch):
        for length in random.integers(1, 13, each if words else 0):
            start = random.integers(0, max(1, len(words) - length + 1))
            short.append(" ".join(words[start : start + length]))
    return short


def train(batch: list[str], toxic: np.ndarray, width: int = 4, epochs: int = 12) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by gradient descent with momentum.

    Steps are scaled by the size of the whole gradient, not of each entry, so
    n-grams that few texts have stay close to where they began, near zero.

    Every part of a clean text is clean, so short excerpts of the clean texts are
    learned too. They keep the vectors of harmless words small, which matters in
    short or repetitive texts, where no average evens them out.
    """
    random = np.random.default_rng(0)
    short = _excerpts([text for text, bad in zip(batch, toxic, strict=True) if not bad], random)
    rows = [*batch, *short]
    bags = [bag for at in range(0, len(rows), 200) for bag in _bags(rows[at : at + 200])]
    classes = np.array([*toxic.astype(int), *[0] * len(short)])
    labels = np.eye(2, dtype=np.float32)[classes]
    # Both classes weigh the same in all, however many rows each has.
    weights = (len(classes) / 2 / np.maximum(np.bincount(classes, minlength=2), 1))[classes, None]
    size = 1 << _BITS
    values = {
        "vectors": random.normal(0, 1e-3, (size, width)).astype(np.float32),
        "softmax": random.normal(0, 0.5, (width, 2)).astype(np.float32),
        "bias": np.zeros(2, np.float32),
    }
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = dict.fromkeys(values, 0.0)
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for chosen in np.array_split(order, max(1, len(order) // 128)):
            number = [len(bags[d][0]) for d in chosen]
            bucket, weight = (np.concatenate(x) for x in zip(*(bags[d] for d in chosen), strict=True))
            starts = np.cumsum(number) - number
            hidden = np.add.reduceat(values["vectors"][bucket] * weight[:, None], starts)
            logits = hidden @ values["softmax"] + values["bias"]
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - labels[chosen]) * weights[chosen] / len(chosen)
            back = np.repeat(error @ values["softmax"].T, number, axis=0) * weight[:, None]
            slopes = {
                "vectors": np.stack([np.bincount(bucket, x, size) for x in back.T], axis=1),
                "softmax": hidden.T @ error,
                "bias": error.sum(0),
            }
            step += 1
            rate = 0.1 * (1 - epoch / epochs)
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (float(np.mean(slope**2)) - second[k])
                steady = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7
                values[k] -= rate * first[k] / (1 - 0.9**step) / steady
    toward = values["softmax"][:, 1] - values["softmax"][:, 0]
    return ToxicityModel(values["vectors"] @ toward, float(values["bias"][1] - values["bias"][0]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    per_class: int = 1500,
) -> ToxicityModel:
    """Train on the labelled texts, about ``per_class`` of each class at most.

    ``labels`` has the id and the label (0 or 1). Rows are chosen there first, so that
    only few ids, never more than the bound allows, meet the texts. Rows with a null
    in any of the columns are left out. Without labels every text scores 0.5.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).alias("toxic")).dropna()
    chosen = F.broadcast(sample_by_class(usable, "toxic", "id", per_class))
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    rows = named.join(chosen, "id").orderBy("id", "text").toPandas()
    return train(list(rows["text"]), rows["toxic"].to_numpy(np.int64))


def scorer(model: ToxicityModel):
    """A column function from text to the chance, 0 to 1, that the text is toxic."""

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model.word_logits, 1)
        for batch in batches:
            yield pa.array(np.concatenate([np.empty(0), *_scores(batch, table, model.bias)]))

    return toxicity


def _scores(batch: pa.Array, table: WordTable, bias: float) -> Iterator[np.ndarray]:
    rows = pa.RecordBatch.from_arrays([batch], ["text"])
    for part in text_slices(iter([rows]), limit=_SLICE):
        split = [words_of(text) for text in texts(part)]
        number = np.fromiter(map(len, split), np.int64, len(split))
        ids = table.rows(list(chain.from_iterable(split)))
        running = np.concatenate([[0], np.cumsum(table.values[ids, 0], dtype=np.float64)])
        ends = np.cumsum(number)
        means = (running[ends] - running[ends - number]) / np.maximum(number, 1)
        yield 1 / (1 + np.exp(-np.clip(means + bias, -30, 30)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and ``score``, from 0 to 1, for every row.

    Null counts as the empty text, which gets the score of the bias alone.
    Repeated rows get equal scores, and other columns are ignored.
    """
    return docs.select(id_col, scorer(model)(F.col(text_col)).alias("score"))
