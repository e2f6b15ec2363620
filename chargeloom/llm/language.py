"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language sample. The phrase count
times the logarithm of the sample length estimates the bits needed to encode the text in that
language. The language with the shortest code length is predicted.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.batches import Ragged, text_bytes, make_text_udf
from chargeloom.llm.rows import sanitize_text, with_struct_fields
from chargeloom.llm.sampling import is_sample_candidate
from chargeloom.llm.suffix_automaton import build_parser, count_phrases
from chargeloom.llm.words import byte_classes
from chargeloom.scaling.checkpoints import checkpoint_and_measure

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LETTER_BYTES = byte_classes(r"[a-z\x80-\xFF]")
_EXCERPT_CHARS = 256
_PARSED_SLICE_BYTES = 4 << 20

# A phrase encodes either a sample offset or a literal byte. Without counting the literals, phrases
# from a tiny sample would cost almost nothing, and its language would be predicted for every text.
_BYTE_VALUES = 256

# Enough texts are selected to fill a sample even if they are all this short.
_SHORT_TEXT_CHARS = 128


def build_language_samples(
    labelled_df: DataFrame,
    chars_per_language: int = 32_000,
    max_total_chars: int = 512_000,
) -> dict[str, str]:
    """Build a sample text for each non-null ``lang`` in ``labelled_df``, for ``identify_languages``.

    Each sample concatenates excerpts from distinct texts, with texts and offsets chosen by hash. It
    is limited to ``chars_per_language`` characters, or an equal share of ``max_total_chars`` if that
    is smaller. The total bounds the memory used by the automata on each worker, at about 200 bytes
    per character. Texts without letters are ignored.
    """
    text = F.col("text")
    texts = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    texts = texts.where(F.isnotnull("lang") & text.rlike(_LETTER))
    lang_counts = checkpoint_and_measure(texts.groupBy("lang").count())
    if lang_counts.rows * _EXCERPT_CHARS > max_total_chars:
        raise ValueError(f"{lang_counts.rows} languages need a larger max_total_chars.")
    sample_chars = min(chars_per_language, max_total_chars // max(lang_counts.rows, 1))

    sample_hash = F.xxhash64(text)
    start = (
        F.pmod(sample_hash, F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(0)) + 1)
        + 1
    )
    excerpt = F.struct(
        sample_hash, F.substring(text, start, _EXCERPT_CHARS).alias("text")
    )
    samples = (
        texts.join(F.broadcast(lang_counts.frame), "lang")
        .where(
            is_sample_candidate(
                sample_hash, sample_chars // _SHORT_TEXT_CHARS + 1, F.col("count")
            )
        )
        .groupBy("lang")
        .agg(
            F.left(
                F.array_join(F.sort_array(F.collect_set(excerpt)).text, " "),
                F.lit(sample_chars),
            )
        )
    )
    return dict(sorted(samples.collect()))


def identify_languages(docs: DataFrame, samples: Mapping[str, str]) -> DataFrame:
    """Add ``lang_pred``, the predicted language from ``samples``, and its ``score`` from 0 to 1.

    Only ``text`` is read, ignoring case, digits and ASCII punctuation. The score is the predicted
    language's softmax weight over scaled negative code lengths; ties go to the first language. A
    text that is null or has no letters gets ``und`` and 0, as do all texts if there are no samples.
    """
    labels = np.array([UNDETERMINED, *samples])
    normalized_samples = normalize_letters(
        pa.array(list(samples.values()), pa.string())
    )
    bits_per_phrase = np.log2(normalized_samples.sizes + _BYTE_VALUES)
    parsers = docs.sparkSession.sparkContext.broadcast(
        [
            tuple(build_parser(normalized_samples[i].tobytes()))
            for i in range(len(normalized_samples))
        ]
    )

    def predict_batch(texts: pa.Array) -> tuple:
        if not parsers.value:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = count_phrases(normalize_letters(texts), parsers.value) * bits_per_phrase
        min_bits = bits.min(axis=1, keepdims=True)
        # Scale differences by the square root of the estimate, since its error grows at that rate.
        scores = 1 / np.exp2((min_bits - bits) / np.sqrt(min_bits + 1)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        return labels[(bits.argmin(axis=1) + 1) * has_letter], scores * has_letter

    predict_udf = make_text_udf(
        predict_batch, "lang_pred STRING, score DOUBLE", _PARSED_SLICE_BYTES
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def normalize_letters(texts: pa.Array) -> Ragged:
    """Return lowercased ``texts`` as bytes, collapsing each run of ASCII non-letters to one space."""
    content = text_bytes(pc.utf8_lower(texts))
    is_letter = np.frombuffer(content.values.tobytes().translate(_LETTER_BYTES), bool)
    follows_letter = np.append(False, is_letter)
    follows_letter[content.bounds] = False
    masked = Ragged(
        np.where(is_letter, content.values, np.uint8(ord(" "))), content.bounds
    )
    return masked.where(is_letter | follows_letter[:-1])
