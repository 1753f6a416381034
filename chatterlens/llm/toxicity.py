"""Toxicity scoring with a sentence-level support vector machine and a subsequence string kernel.

The kernel between two sentences is the sum of :class:`SubsequenceKernel` over their word pairs.
The Nystrom method approximates it with a few hundred landmark words, so a sentence's margin is a
sum over its words, and each distinct word is compared with the landmarks only once. A document
takes the score of its highest-scoring sentence, regardless of position.

Labels may apply to single sentences or whole documents. Every sentence of a clean document is a
clean example, and a toxic document has at least one toxic sentence. Training uses multiple-instance
learning (Andrews et al., 2002): it alternates between fitting the SVM and using Spark to find each
document's highest-scoring sentence, which yields both the toxic examples and the hard negatives.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, pairwise
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    size,
    struct,
    when,
    xxhash64,
)

from chatterlens.functions.values import total, unique_column_name
from chatterlens.llm.labelled import sample_labelled_documents
from chatterlens.llm.sentences import SentenceBatch
from chatterlens.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from chatterlens.llm.svm import fit_sigmoid, fit_svm, sigmoid
from chatterlens.llm.words import WordCache
from chatterlens.operators.batches import (
    sizes_to_offsets,
    run_starts,
    to_valid_utf8,
    with_batch_columns,
)
from chatterlens.storage.scratch import Scratch

THRESHOLD = 0.3

_CANDIDATES_PER_LANDMARK = 32
_MIN_TOXIC_DOCUMENTS = 3
_SENTENCES_PER_BLOCK = 128

Sentence = tuple[str, ...]


@dataclass(frozen=True)
class ToxicityTraining:
    """Hyperparameters for training a toxicity model.

    At most ``max_labelled`` documents are used. The initial landmarks are the ``n_landmarks`` most
    informative words, plus as many as are needed to cover the toxic documents. Each of the
    ``n_passes`` selects at most ``max_sentences`` sentences per label, and each pass after the
    first adds ``n_lookalikes`` hard negative words as landmarks. ``cost`` is the SVM penalty for
    margin violations. Training data is augmented with a misspelling of each toxic sentence's
    highest-scoring word.
    """

    max_labelled: int = 20_000
    max_sentences: int = 3_000
    n_passes: int = 3
    n_landmarks: int = 96
    n_lookalikes: int = 96
    cost: float = 2.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM with Platt-scaled document scores.

    A sentence's margin is ``bias`` plus the weighted sum of its words' landmark similarities.
    A document's score is ``sigmoid(slope * max_margin + intercept)``.
    """

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def word_margins(self, words: Sequence[str]) -> list[float]:
        """Return each word's contribution to the margin of its sentence."""
        blocks = self.landmarks.in_blocks(words)
        return np.concatenate(
            [block.astype(float) @ self.weights for block in blocks]
        ).tolist()

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the toxicity score of each text."""
        sentences, margins = self._margins(texts)
        max_margins = np.maximum.reduceat(margins, run_starts(sentences.rows))
        return [sigmoid(self.slope * max_margins + self.intercept)]

    def worst_sentences(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the margin and words of each text's highest-scoring sentence."""
        sentences, margins = self._margins(texts)
        bounds = pairwise([*run_starts(sentences.rows), len(margins)])
        top_indices = [start + margins[start:end].argmax() for start, end in bounds]
        return margins[top_indices], [
            sentences.words_of(index) for index in top_indices
        ]

    def _margins(self, texts: pa.Array) -> tuple[SentenceBatch, np.ndarray]:
        sentences = SentenceBatch.of(texts)
        return sentences, self.bias + sentences.totals(
            np.array(self._cache(sentences.vocabulary))
        )

    @cached_property
    def _cache(self) -> WordCache[float]:
        return WordCache(replace(self).word_margins)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTraining = ToxicityTraining(),
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id`` and ``label``, 1 for toxic), using only the text.

    See :func:`sample_labelled_documents` for how nulls and duplicate ids are handled. Identical
    texts are deduplicated. If no word distinguishes the toxic texts, every score is the fraction
    of toxic labels, or 0 if there are no labels.
    """
    sample = sample_labelled_documents(documents, labels, config.max_labelled)
    sample = sample.groupBy("text").agg(
        F.min("doc_id").alias("id"), F.max("label").alias("label")
    )
    with Scratch(documents.sparkSession) as scratch:
        sample, metrics = scratch.save_measured(
            sample, n=count("*"), n_toxic=total("label")
        )
        base_rate = metrics["n_toxic"] / max(metrics["n"], 1)
        min_support = min(_MIN_TOXIC_DOCUMENTS, metrics["n_toxic"])
        indicators = scratch.save(_find_indicator_words(sample, base_rate, min_support))
        weights = _select_informative_words(indicators, config.n_landmarks)
        weights |= _select_covering_words(indicators, [*weights])
        model = ToxicityModel(
            LandmarkIndex(config.kernel, weights), np.array([*weights.values()])
        )
        if not weights:
            with np.errstate(divide="ignore"):
                return replace(
                    model, intercept=float(np.log(base_rate) - np.log1p(-base_rate))
                )
        clean: list[Sentence] = [()]
        for iteration in range(config.n_passes):
            top_sentences = _collect_top_scoring_sentences(sample, model)
            by_margin = top_sentences.sort_by([("margin", "descending")])
            hard_negatives = _select_sentences(by_margin, 0, config.max_sentences)
            clean = list(dict.fromkeys([*clean, *hard_negatives]))
            new_landmarks = (
                _mine_hard_negative_words(model, hard_negatives, config.n_lookalikes)
                if iteration
                else []
            )
            toxic = _select_sentences(top_sentences, 1, config.max_sentences)
            model = _refit_model(model, new_landmarks, toxic, clean, config)
        return _calibrate_model(
            model, _collect_top_scoring_sentences(sample, model), config.max_sentences
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1, higher for toxic texts. Reads only ``text``, without truncation.

    Rows are scored independently, including duplicates and rows with a null id. A text that is null
    or has no words is scored as an empty sentence, which is always a clean training example.
    """
    return with_batch_columns(
        documents, to_valid_utf8(), model.scores, f"{output_col} double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        score_toxicity(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _find_indicator_words(
    sample: DataFrame, base_rate: float, min_support: int
) -> DataFrame:
    """Find words with positive lift that occur in at least ``min_support`` toxic texts.

    The result has columns ``word``, ``purity`` (squared lift) and ``toxic_ids``.
    """
    with_words = with_batch_columns(
        sample, col("text"), _distinct_words, "words array<string>"
    )
    lift = size("toxic_ids") / (col("n") + base_rate) - base_rate
    return (
        with_words.select("id", "label", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("n"),
            expr("collect_list(id) FILTER (WHERE label = 1) toxic_ids"),
        )
        .filter((lift > 0) & (size("toxic_ids") >= min_support))
        .select("word", (lift**2).alias("purity"), "toxic_ids")
    )


def _select_informative_words(indicators: DataFrame, n_words: int) -> dict[str, float]:
    """Return the ``n_words`` most informative indicator words with their initial weights.

    Selection is greedy, and a document's weight is halved for each selected word it contains. This
    stops the harmless words of a heavily duplicated toxic text from crowding out rarer insults.
    """
    by_gain = indicators.orderBy(desc(col("purity") * size("toxic_ids")), "word")
    candidates = by_gain.take(_CANDIDATES_PER_LANDMARK * n_words)
    doc_weights = dict.fromkeys(
        chain.from_iterable(row.toxic_ids for row in candidates), 1.0
    )
    heap = [
        (-row.purity * len(row.toxic_ids), index)
        for index, row in enumerate(candidates)
    ]
    selected: dict[str, float] = {}
    while heap and len(selected) < n_words:
        _, index = heapq.heappop(heap)
        word, purity, toxic_ids = candidates[index]
        gain = purity * sum(doc_weights[doc_id] for doc_id in sorted(toxic_ids))
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, index))
        else:
            selected[word] = gain**0.5
            doc_weights.update(
                {doc_id: doc_weights[doc_id] / 2 for doc_id in toxic_ids}
            )
    return selected


def _select_covering_words(
    indicators: DataFrame, selected: Sequence[str]
) -> dict[str, float]:
    """Return the highest-purity word of each uncovered toxic document, with its initial weight.

    A document is covered if it contains a ``selected`` word with at least half its maximum purity,
    so a common word that is only weakly associated with toxicity cannot replace a rare insult.
    """
    gain = (col("purity") * size("toxic_ids")).alias("gain")
    uncovered = (
        indicators.select("word", "purity", gain, "toxic_ids")
        .select("word", "purity", "gain", explode("toxic_ids").alias("id"))
        .groupBy("id")
        .agg(
            F.max(struct("purity", "gain", "word")).alias("purest"),
            F.max(when(col("word").isin(*selected), col("purity")).otherwise(0)).alias(
                "held"
            ),
        )
        .filter(col("held") < col("purest.purity") / 2)
    )
    words = uncovered.select("purest.word", "purest.gain").distinct().collect()
    return {row.word: row.gain**0.5 for row in sorted(words)}


def _distinct_words(texts: pa.Array) -> list[pa.ListArray]:
    sentences = SentenceBatch.of(texts)
    packed = np.sort(sentences.rows[sentences.owners] << 32 | sentences.codes)
    packed = packed[run_starts(packed)]
    words = pa.array(sentences.vocabulary, pa.string()).take(packed & 0xFFFFFFFF)
    offsets = np.searchsorted(packed >> 32, np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(offsets, words)]


def _collect_top_scoring_sentences(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Collect each document's highest-scoring sentence to the driver, in a deterministic order.

    The result is small because the sample is bounded and sentences are short.
    """
    schema = "margin double, words array<string>"
    top_sentences = with_batch_columns(
        sample, col("text"), model.worst_sentences, schema
    )
    return (
        top_sentences.withColumn("id", xxhash64("id"))
        .drop("text")
        .toArrow()
        .sort_by("id")
    )


def _select_sentences(
    top_sentences: pa.Table, label: int, limit: int
) -> list[Sentence]:
    words = top_sentences["words"].filter(top_sentences["label"].to_numpy() == label)
    return [tuple(sentence) for sentence in words[:limit].to_pylist() if sentence]


def _mine_hard_negative_words(
    model: ToxicityModel, clean: Sequence[Sentence], n_words: int
) -> list[str]:
    """Return the highest-scoring words in clean sentences that are not already landmarks."""
    words = sorted(set(chain.from_iterable(clean)).difference(model.landmarks.words))
    top_words = heapq.nlargest(
        n_words, zip(model.word_margins(words), words, strict=True)
    )
    return [word for _, word in top_words]


def _generate_misspelt_examples(
    model: ToxicityModel, toxic: Sequence[Sentence], clean: Sequence[Sentence]
) -> list[Sentence]:
    """Insert a letter into each toxic sentence's highest-scoring word to create new examples.

    The word is appended to a clean sentence, because in its original sentence the SVM could learn
    the surrounding words instead.
    """
    words = sorted(set(chain.from_iterable(toxic)))
    margins = dict(zip(words, model.word_margins(words), strict=True))
    rng, examples = Random(0), []
    for top_word in (max(sentence, key=margins.get) for sentence in toxic):
        position = rng.randrange(1, max(len(top_word), 2))
        misspelt = (
            top_word[:position] + rng.choice(ascii_lowercase) + top_word[position:]
        )
        examples.append((*rng.choice(clean), misspelt))
    return examples


def _refit_model(
    model: ToxicityModel,
    new_landmarks: Sequence[str],
    toxic: Sequence[Sentence],
    clean: Sequence[Sentence],
    config: ToxicityTraining,
) -> ToxicityModel:
    landmarks = LandmarkIndex(config.kernel, [*model.landmarks.words, *new_landmarks])
    projection = landmarks.nystrom_map()
    sentences = [*clean, *toxic, *_generate_misspelt_examples(model, toxic, clean)]
    features = np.zeros((len(sentences), projection.shape[1]), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BLOCK):
        block = sentences[start : start + _SENTENCES_PER_BLOCK]
        sizes = [len(sentence) for sentence in block]
        non_empty = np.flatnonzero(sizes)
        similarities = np.concatenate(
            [*landmarks.in_blocks(list(chain.from_iterable(block)))]
        )
        features[start + non_empty] = (
            np.add.reduceat(similarities, sizes_to_offsets(sizes)[non_empty])
            @ projection
        )
    weights, bias = fit_svm(
        features, np.arange(len(sentences)) >= len(clean), config.cost
    )
    return ToxicityModel(landmarks, projection @ weights, bias)


def _calibrate_model(
    model: ToxicityModel, top_sentences: pa.Table, max_sentences: int
) -> ToxicityModel:
    """Calibrate scores with Platt scaling.

    Misspelt examples are included, or their lower margins would be scored as clean.
    """
    clean, toxic = (
        _select_sentences(top_sentences, label, max_sentences) for label in (0, 1)
    )
    misspelt = _generate_misspelt_examples(model, toxic, [(), *clean])
    margins, _ = model.worst_sentences(pa.array(map(" ".join, misspelt), pa.string()))
    slope, intercept = fit_sigmoid(
        np.append(top_sentences["margin"], margins),
        np.append(top_sentences["label"], np.ones(len(margins))),
    )
    return replace(model, slope=slope, intercept=intercept)
