"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of document excerpts that the compressor can reference. A text
compresses best with the dictionary that contains its words. Texts are normalised to remove case and punctuation, then
compressed in short frames, because in a long frame back-references to the text itself would outweigh the dictionary.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseer.llm.documents import slice_by_size
from gridseer.llm.words import split_alphanumeric
from gridseer.operators.joins import join_local_values

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_OVERSAMPLING = 2

# Padding: Zstandard does not search the last bytes of a frame for matches, so it would skip a very short text entirely.
_FRAME_END = b" " * 32


@dataclass(frozen=True)
class LanguageSettings:
    """Model settings. Each dictionary uses one excerpt from each of up to ``max_examples`` hash-sampled documents.

    A prediction is rejected if its relative size saving over the second-best candidate is below ``min_margin``.
    """

    max_examples: int = 256
    excerpt_chars: int = 512
    max_languages: int = 500
    level: int = 5
    frame_bytes: int = 2048
    min_margin: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries keyed by language. Ties are broken by insertion order."""

    settings: LanguageSettings
    dictionaries: dict[str, bytes]

    def identify(self, texts: Column) -> Column:
        """Compress each full text with every dictionary and return a struct of ``closest``, ``margin`` and ``lang``.

        ``margin`` is the fraction of bytes (0 to 1) that ``closest`` saves over the next best option, which may be no
        dictionary. ``lang`` is ``closest``, or ``und`` if the margin is below ``min_margin``. If the text is null or
        has no letters, or the model has no languages, both language fields are ``und`` and the margin is 0.
        """

        def identify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                self._compressor(content)
                for content in (*self.dictionaries.values(), b"")
            ]
            for batch in batches:
                yield pa.concat_arrays(
                    [
                        self._identify(compressors, batch[chunk])
                        for chunk in slice_by_size(batch)
                    ]
                )

        return F.arrow_udf(
            identify_batches, "closest string, margin double, lang string"
        )(texts.cast("string"))

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=self.settings.level)
        return zstandard.ZstdCompressor(
            level=self.settings.level, dict_data=dictionary, write_content_size=False
        )

    def _frames(self, text: bytes) -> list[bytes]:
        size = self.settings.frame_bytes
        return [
            b" " + text[start : start + size] + _FRAME_END
            for start in range(0, max(len(text), 1), size)
        ]

    def _identify(
        self, compressors: list[zstandard.ZstdCompressor], texts: pa.Array
    ) -> pa.Array:
        closest = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.dictionaries:
            text_frames = [
                self._frames(text) for text in _normalise(texts.filter(has_letter))
            ]
            sizes = np.array(
                [
                    [_encoded_size(compressor, frames) for frames in text_frames]
                    for compressor in compressors
                ]
            )
            closest[has_letter] = np.array(list(self.dictionaries), object)[
                sizes[:-1].argmin(axis=0)
            ]
            margins[has_letter] = 1 - sizes[:-1].min(axis=0) / np.sort(sizes, axis=0)[1]
        predictions = np.where(
            margins >= self.settings.min_margin, closest, UNDETERMINED
        )
        fields = [
            pa.array(closest, pa.string()),
            margins,
            pa.array(predictions, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["closest", "margin", "lang"])


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Build a compression dictionary for each ``lang`` in ``docs``. Ties between languages are broken alphabetically.

    Rows with a null ``lang`` or no letters are ignored, and excerpts are deduplicated. Raises ``ValueError`` if there
    are more than ``max_languages`` languages, since every task needs all dictionaries.
    """
    valid_docs = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    lang_counts = (
        valid_docs.groupBy("lang").count().limit(settings.max_languages + 1).collect()
    )
    if len(lang_counts) > settings.max_languages:
        raise ValueError(
            f"the documents have more than {settings.max_languages} languages"
        )

    # Downsample each language to a small multiple of the sample size first, so the sort does not grow with the corpus.
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    candidates = join_local_values(
        valid_docs, lang_counts, "lang string, n_documents long", ["lang"]
    )
    candidates = candidates.filter(
        sample_hash / 2.0**63 * F.col("n_documents")
        < _OVERSAMPLING * settings.max_examples
    )
    start = (
        sample_hash
        % F.greatest(F.length("text") - settings.excerpt_chars + 1, F.lit(1))
        + 1
    )
    excerpt = F.substring("text", start, settings.excerpt_chars).alias("excerpt")
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    ranked = candidates.select("lang", sample_hash.alias("draw"), excerpt).withColumn(
        "place", row_number
    )
    sample = ranked.filter(F.col("place") <= settings.max_examples).toArrow()

    excerpts_by_lang = defaultdict(set)
    for lang, words in zip(
        sample["lang"].to_pylist(), _normalise(sample["excerpt"]), strict=True
    ):
        excerpts_by_lang[lang].add(words)
    return LanguageModel(
        settings,
        {
            lang: b" ".join(sorted(excerpts))
            for lang, excerpts in sorted(excerpts_by_lang.items())
        },
    )


def _normalise(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    words = split_alphanumeric(texts)
    folded = words.folded.tobytes()
    return [
        b" ".join(folded[start:end].split())
        for start, end in pairwise(words.text_starts.tolist())
    ]


def _encoded_size(compressor: zstandard.ZstdCompressor, frames: list[bytes]) -> int:
    return sum(len(compressor.compress(frame)) for frame in frames)
