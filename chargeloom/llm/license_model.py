"""Training for the licence classifier, a sparse multinomial logistic regression on word n-grams.

The training set is small and bounded in size: synthetic paragraphs generated from the known
licences, and a background sample of the corpus that provides negative examples.
"""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from chargeloom.llm.license_texts import (
    UNKNOWN,
    LicenseFamily,
    generate_synthetic_paragraphs,
)

NON_WORD = "[^a-z0-9]+"

# N-grams made up only of these words and numbers carry no licence signal.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can for from he her in into is it its may no not of on or "
    "she that the this to was with without you".split()
)

# A paragraph matches a template if it contains at least this fraction of the template's bigrams.
MIN_TEMPLATE_SHARE = 0.8

_TRAINING_STEPS = 200
_LEARNING_RATE = 1.0
_L1_PENALTY = 2e-5
_HOLDOUT_FRACTION = 0.25
_TEMPERATURES = np.geomspace(0.5, 4, 19)
_FALSE_POSITIVE_RATE = 0.001


@dataclass(frozen=True)
class LicenseModel:
    """Linear model of the calibrated log-odds of each of ``families`` against the unknown class.

    The log-odds are ``bias`` plus the ``weights`` of the n-grams present. A paragraph is classified
    as unknown if its top family's probability is below ``min_probability``. ``templates`` holds the
    bigrams of each family's names and notices.
    """

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    min_probability: float
    templates: dict[str, list[list[str]]]


def is_cue(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit() and len(word) > 1


def word_pairs(text: str) -> set[str]:
    return set(map(" ".join, pairwise(re.sub(NON_WORD, " ", text.lower()).split())))


def ngrams(text: str) -> set[str]:
    """Return the unigrams and bigrams of ``text`` that contain a cue word."""
    candidates = {*re.split(NON_WORD, text.lower()), *word_pairs(text)}
    return {ngram for ngram in candidates if any(map(is_cue, ngram.split()))}


def build_vocabulary(families: Mapping[str, LicenseFamily]) -> list[str]:
    """Return every n-gram that can appear as a model feature or in a template."""
    texts = {
        text for _, text in generate_synthetic_paragraphs(families, random.Random(0))
    }
    return sorted(
        {ngram for text in texts for ngram in ngrams(text) | word_pairs(text)}
    )


def fit_license_model(
    families: Mapping[str, LicenseFamily], background: Iterable[set]
) -> LicenseModel:
    """Fit the classifier on synthetic notices and the n-grams of ``background`` paragraphs.

    Background paragraphs are labelled unknown, or dropped if they match a template. A quarter of
    all examples is held out to tune the temperature and the probability threshold that limits the
    false positive rate on unknown paragraphs to 0.1%.
    """
    templates = {
        name: [sorted(word_pairs(text)) for text in (*family.names, *family.notices)]
        for name, family in families.items()
    }
    all_templates = [
        bigrams
        for family_templates in templates.values()
        for bigrams in family_templates
    ]
    if not all(all_templates):
        raise ValueError("Every name and notice of a licence needs at least two words.")

    rng = random.Random(0)
    examples = [
        (label, ngrams(text))
        for label, text in generate_synthetic_paragraphs(families, rng)
    ]
    vocabulary = sorted({ngram for _, ngram_set in examples for ngram in ngram_set})
    examples += [
        (UNKNOWN, ngram_set)
        for ngram_set in background
        if all(
            len(ngram_set & {*bigrams}) < MIN_TEMPLATE_SHARE * len(bigrams)
            for bigrams in all_templates
        )
    ]
    rng.shuffle(examples)
    holdout_size = int(len(examples) * _HOLDOUT_FRACTION)
    classes = [UNKNOWN, *families]
    holdout = _LabelledExamples(examples[:holdout_size], classes, vocabulary)

    weights = _fit_adagrad(
        _LabelledExamples(examples[holdout_size:], classes, vocabulary)
    )
    weights /= min(
        _TEMPERATURES, key=lambda temperature: holdout.loss(weights / temperature)
    )
    negative_scores = holdout.probabilities(weights)[holdout.labels == 0, 1:].max(
        axis=1
    )
    return LicenseModel(
        list(families),
        weights[0, 1:].tolist(),
        {
            ngram: row[1:].tolist()
            for ngram, row in zip(vocabulary, weights[1:])
            if row.any()
        },
        max(0.5, float(np.quantile(negative_scores, 1 - _FALSE_POSITIVE_RATE))),
        templates,
    )


class _LabelledExamples:
    """Labelled paragraphs as a binary feature matrix. Feature 0 is the bias; class 0 is unknown."""

    def __init__(
        self,
        examples: Sequence[tuple[str, set]],
        classes: list[str],
        vocabulary: list[str],
    ):
        feature_index = {ngram: index for index, ngram in enumerate(vocabulary, 1)}
        self.labels = np.array([classes.index(label) for label, _ in examples])
        self.targets = np.eye(len(classes), dtype=np.float32)[self.labels]
        self.features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
        for row, (_, ngram_set) in enumerate(examples):
            self.features[
                row, [0, *(feature_index.get(ngram, 0) for ngram in ngram_set)]
            ] = 1

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        logits = self.features @ weights.astype(np.float32)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def loss(self, weights: np.ndarray) -> float:
        return -np.log(
            (self.probabilities(weights) * self.targets).sum(axis=1) + 1e-12
        ).mean()


def _fit_adagrad(examples: _LabelledExamples) -> np.ndarray:
    """Minimize L1-penalized log loss with proximal AdaGrad, fixing unknown-class weights at zero."""
    weights = np.zeros((examples.features.shape[1], examples.targets.shape[1]))
    squared_gradient_sum = np.full_like(weights, 1e-8)
    for _ in range(_TRAINING_STEPS):
        errors = examples.probabilities(weights) - examples.targets
        gradient = examples.features.T @ errors / len(errors)
        squared_gradient_sum += gradient**2
        step_sizes = _LEARNING_RATE / np.sqrt(squared_gradient_sum)
        updated = weights - step_sizes * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1_PENALTY, 0
        )
        weights[:, 0] = 0
    return weights
