"""Paragraph-level licence detection using only built-in column expressions.

The model's few hundred weights are embedded in the query plan, so a scan needs no shuffle.
"""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.license_model import (
    MIN_TEMPLATE_SHARE,
    NON_WORD,
    LicenseModel,
    fit_license_model,
    is_cue,
    build_vocabulary,
)
from chargeloom.llm.license_texts import FAMILIES, UNKNOWN, LicenseFamily
from chargeloom.llm.rows import let, named_struct, sanitize_text, with_struct_fields
from chargeloom.llm.sampling import hash_sample

# Spark map lookups are linear scans, so the weights are sharded by CRC32 across this many maps.
_NUM_WEIGHT_MAPS = 256


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    background_paragraphs: int = 2000,
) -> LicenseModel:
    """Fit the classifier, using up to ``background_paragraphs`` lines of ``docs`` as negatives.

    Lines are sampled by hash, at most one per document, and only their n-grams are collected.
    """
    texts = hash_sample(docs.select("text"), F.xxhash64("text"), background_paragraphs)
    lines = F.split(sanitize_text(), "\n")
    sampled_lines = texts.select(
        F.get(lines, F.pmod(F.hash("text"), F.size(lines))).alias("line")
    )
    vocabulary = _typed_literal(build_vocabulary(families), "ARRAY<STRING>")
    line_ngrams = let(
        _tokenize(F.col("line")), lambda words: F.concat(words, _word_pairs(words))
    )
    rows = sampled_lines.select(F.array_intersect(line_ngrams, vocabulary)).collect()
    return fit_license_model(families, [set(ngrams) for (ngrams,) in sorted(rows)])


def scan_licenses(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = "\n"
) -> DataFrame:
    """Classify each paragraph and confirm predictions against the predicted family's templates.

    Text is split on the regular expression ``paragraph_break``. Adds ``notices`` (for each paragraph
    not classified as unknown: its zero-based ``paragraph`` index, ``family``, ``probability``,
    ``template_share`` and ``confirmed`` flag), ``licenses`` (the confirmed families, sorted), and
    ``license`` with its ``probability`` (from the most probable confirmed notice; ties go to the
    first). If none is confirmed, as for null or empty text, these two are ``unknown`` and null.
    """
    paragraphs = F.split(sanitize_text(), paragraph_break)
    predictions = F.transform(
        paragraphs,
        lambda paragraph, index: _classify_paragraph(paragraph, index, model),
    )

    def summarize_notices(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice.confirmed)
        sort_keys = F.transform(
            confirmed,
            lambda notice: F.struct(
                notice.probability, -notice.paragraph, notice.family
            ),
        )
        return named_struct(
            license=F.coalesce(F.array_max(sort_keys).family, F.lit(UNKNOWN)),
            probability=F.array_max(confirmed.probability),
            licenses=F.sort_array(F.array_distinct(confirmed.family)),
            notices=notices,
        )

    return with_struct_fields(
        docs, let(F.array_compact(predictions), summarize_notices)
    )


def _classify_paragraph(
    paragraph: Column, index: Column, model: LicenseModel
) -> Column:
    """Return the prediction for a paragraph, or null if it is classified as unknown."""
    cue_words = sorted(
        {word for ngram in model.weights for word in ngram.split() if is_cue(word)}
    )
    families = _typed_literal(model.families, "ARRAY<STRING>")
    templates = _typed_literal(model.templates, "MAP<STRING, ARRAY<ARRAY<STRING>>>")

    def match_templates(prediction: Column, bigrams: Column) -> Column:
        overlaps = F.transform(
            F.try_element_at(templates, prediction.family),
            lambda template: F.size(F.array_intersect(template, bigrams))
            / F.size(template),
        )
        return let(
            F.array_max(overlaps),
            lambda max_overlap: named_struct(
                paragraph=index,
                family=prediction.family,
                probability=prediction.probability,
                template_share=max_overlap,
                confirmed=max_overlap >= MIN_TEMPLATE_SHARE,
            ),
        )

    def predict_family(logits: Column) -> Column:
        max_logit = F.array_max(logits)
        normalizer = F.aggregate(
            logits, F.exp(-max_logit), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        family = F.get(families, F.array_position(logits, max_logit).cast("int") - 1)
        return named_struct(family=family, probability=1 / normalizer)

    def classify(words: Column, bigrams: Column) -> Column:
        return let(
            let(_logits(F.array_union(words, bigrams), model), predict_family),
            lambda best: F.when(
                best.probability >= model.min_probability,
                match_templates(best, bigrams),
            ),
        )

    # Every weighted n-gram contains a cue word, so a paragraph without one has no licence signal.
    return let(
        _tokenize(paragraph),
        lambda words: F.when(
            F.exists(words, lambda word: word.isin(cue_words)),
            let(_word_pairs(words), lambda bigrams: classify(words, bigrams)),
        ),
    )


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    shards: list[dict] = [{} for _ in range(_NUM_WEIGHT_MAPS)]
    for ngram, weights in model.weights.items():
        shards[zlib.crc32(ngram.encode()) % _NUM_WEIGHT_MAPS][ngram] = weights
    weight_maps = _typed_literal(shards, "ARRAY<MAP<STRING, ARRAY<DOUBLE>>>")

    def lookup_weights(ngram: Column) -> Column:
        return F.try_element_at(
            F.get(weight_maps, (F.crc32(ngram) % _NUM_WEIGHT_MAPS).cast("int")), ngram
        )

    return F.aggregate(
        F.array_compact(F.transform(ngrams, lookup_weights)),
        _typed_literal(model.bias, "ARRAY<DOUBLE>"),
        lambda acc, weights: F.zip_with(
            acc, weights, lambda total, weight: total + weight
        ),
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NON_WORD), "")


def _word_pairs(words: Column) -> Column:
    return F.array_compact(
        F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
    )


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
