"""Score texts for toxicity using two Kneser-Ney bigram models, trained on toxic and ordinary texts respectively.

Each word is tokenised into a stem and an optional suffix, so rare words share statistics with words of the same stem.
Each class's bigram estimate is interpolated with its continuation counts, which are in turn interpolated with a backoff
distribution shared by both classes. An n-gram retains class-specific counts only if the difference between classes is
large and statistically significant. Otherwise its full count moves to the lower-order distribution, as in revised
Kneser pruning (Siivola, Hirsimäki and Virpioja, 2007). Rare n-grams therefore fall back to the shared counts,
have the same weight in both models, and cannot skew a score.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.llm.arrays import (
    KeyIndex,
    is_run_start,
    list_sums,
    lengths_to_offsets,
    sort_lists,
    span_hashes,
    window_hashes,
)
from gridseer.llm.documents import apply_to_texts, map_slices
from gridseer.llm.staging import checkpoint_and_release
from gridseer.llm.words import split_alphanumeric
from gridseer.operators.joins import join_lookup
from gridseer.session import ensure_min_parallelism
from gridseer.storage import scratch

CLASSES = ("ordinary", "toxic")

_TEXT_START = 0
_SHARED_SLOTS = 1 << 18
_FINGERPRINT_TOKENS = 8


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity models.

    ``max_examples`` limits the labelled training documents per class, which are sampled by a hash of their ids.
    ``max_entries`` limits the n-grams of each order that retain class-specific counts, bounding the model size.
    To retain those counts, an n-gram must be at least ``min_ratio`` times as frequent in one class as in the other.
    This avoids penalising every document in a language or topic that is slightly overrepresented in the toxic examples.
    """

    max_examples: int = 50_000
    max_entries: int = 200_000
    min_ratio: float = 8.0
    stem_bytes: int = 6
    discount: float = 0.75
    standard_length: int = 100


@dataclass(frozen=True)
class Counts:
    """Discounted counts by key, with a column for each class."""

    index: KeyIndex
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted ordinary and toxic language models. The last axis of per-class arrays follows the order of ``CLASSES``."""

    settings: ToxicitySettings
    prior_log_odds: float
    shared: np.ndarray
    shared_weights: np.ndarray
    unigrams: Counts
    backoff_weights: Counts
    bigrams: Counts

    def score(self, texts: Column) -> Column:
        """Return a struct of ``score``, ``n_tokens`` and the mean per-token log-likelihood under each model.

        The score is the probability of toxicity normalised to ``standard_length`` tokens, so it is independent of
        text length. Null texts and texts without words get the prior: the fraction of toxic examples, capped below 0.5.
        """
        schema = "score double, n_tokens long, ordinary_log_likelihood double, toxic_log_likelihood double"
        return apply_to_texts(self._score, texts, schema)

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each token given its context, for both classes."""
        probs = self.shared[tokens % _SHARED_SLOTS, None] * self.shared_weights
        token_idx, entry_idx = self.unigrams.index.find(tokens)
        probs[token_idx] += self.unigrams.values[entry_idx]
        token_idx, entry_idx = self.backoff_weights.index.find(contexts)
        probs[token_idx] *= self.backoff_weights.values[entry_idx]
        match_idx, entry_idx = self.bigrams.index.find(
            contexts[token_idx] << 32 | tokens[token_idx]
        )
        probs[token_idx[match_idx]] += self.bigrams.values[entry_idx]
        return probs

    def _score(self, texts: pa.Array) -> pa.Array:
        contexts, tokens, offsets = tokenise(texts, self.settings.stem_bytes)
        n_tokens = np.diff(offsets)
        log_probs = np.log(self.probabilities(contexts, tokens))
        ordinary_ll, toxic_ll = (
            list_sums(column, offsets, np.float64) / np.maximum(n_tokens, 1)
            for column in log_probs.T
        )
        log_odds = self.prior_log_odds + self.settings.standard_length * (
            toxic_ll - ordinary_ll
        )
        return pa.StructArray.from_arrays(
            [(1 + np.tanh(log_odds / 2)) / 2, n_tokens, ordinary_ll, toxic_ll],
            ["score", "n_tokens", "ordinary_log_likelihood", "toxic_log_likelihood"],
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit both models on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Labels with a null id or any other value are ignored, and an id with conflicting labels is treated as toxic.
    Exact duplicates and most near-duplicates are counted once. If either class has no examples, the models are
    identical and no text is classified as toxic.
    """
    with scratch.scope(docs.sparkSession):
        examples, n_examples = _sample_training_examples(docs, labels, settings)
        bigrams = checkpoint_and_release(
            map_slices(
                examples,
                "text",
                partial(_extract_bigrams, settings.stem_bytes),
                "toxic int, keys array<long>",
            )
            .select("toxic", F.explode("keys").alias("key"))
            .groupBy("key")
            .agg(
                F.sum(1 - F.col("toxic")).alias("ordinary"),
                F.sum("toxic").alias("toxic"),
            )
        )
        bigrams = _prune(bigrams, _class_totals(bigrams), settings)
        # A retained bigram adds 1 to its token's continuation count; a pruned bigram adds its full count.
        by_token = bigrams.groupBy(F.col("key").bitwiseAND(0xFFFFFFFF).alias("key"))
        unigrams = checkpoint_and_release(
            by_token.agg(
                *(F.sum(_backoff_count(name, 1)).alias(name) for name in CLASSES)
            )
        )
        totals = _class_totals(unigrams)
        return _build_model(
            bigrams, _prune(unigrams, totals, settings), totals, n_examples, settings
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns. Null and empty texts are kept."""
    return docs.filter(model.score(F.col("text"))["score"] < threshold)


def tokenise(
    texts: pa.Array, stem_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(contexts, tokens, offsets)``: each token's predecessor, the 31-bit token hashes and per-text offsets."""
    words = split_alphanumeric(texts)
    stem_ends = np.minimum(words.starts + stem_bytes, words.ends)
    has_suffix = stem_ends < words.ends
    stem_offsets = lengths_to_offsets(1 + has_suffix)
    suffixed_idx = np.flatnonzero(has_suffix)
    hashes = np.empty(stem_offsets[-1], np.uint64)
    hashes[stem_offsets[:-1]] = span_hashes(words.folded, words.starts, stem_ends)
    hashes[stem_offsets[suffixed_idx] + 1] = ~span_hashes(
        words.folded, stem_ends[suffixed_idx], words.ends[suffixed_idx]
    )
    tokens = (hashes >> 33).view(np.int64)
    offsets = stem_offsets[words.offsets]
    contexts = np.roll(tokens, 1)
    contexts[offsets[offsets < len(tokens)]] = _TEXT_START
    return contexts, tokens, offsets


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, dict[int, int]]:
    """Return a deduplicated training sample with columns ``toxic`` and ``text``, and the example count per label."""
    texts = ensure_min_parallelism(docs.select("doc_id", F.col("text").cast("string")))
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    ordinary, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
        for label in (0, 1)
    )

    def join_texts(sampled_labels: DataFrame) -> DataFrame:
        return join_lookup(
            texts,
            sampled_labels,
            ["doc_id"],
            "inner",
            at_most=2 * settings.max_examples,
        )

    fingerprint = apply_to_texts(_fingerprints, F.col("text"), "long").alias(
        "fingerprint"
    )
    by_fingerprint = (
        join_texts(ordinary.union(toxic))
        .select("doc_id", "toxic", fingerprint)
        .groupBy("toxic", "fingerprint")
    )
    deduplicated = checkpoint_and_release(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
        .distinct()
    )
    return join_texts(deduplicated).select("toxic", "text"), dict(
        deduplicated.groupBy("toxic").count().collect()
    )


def _fingerprints(texts: pa.Array) -> pa.Array:
    """Return each text's minimum word-shingle hash (MinHash), which near-duplicates are likely to share."""
    words = split_alphanumeric(texts)
    hashes = words.hashes()
    shingle_size = _FINGERPRINT_TOKENS
    shingle_hashes = window_hashes(hashes, shingle_size)
    fingerprints = [
        (
            shingle_hashes[start : end - shingle_size + 1].min()
            if end - start >= shingle_size
            else hashes[start:end].sum()
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _extract_bigrams(stem_bytes: int, examples: pa.RecordBatch) -> pa.RecordBatch:
    """Extract each document's distinct bigrams, so that a single repetitive text cannot inflate the counts."""
    contexts, tokens, offsets = tokenise(examples["text"], stem_bytes)
    keys = contexts << 32 | tokens
    sort_lists(keys, offsets)
    is_first = is_run_start(keys)
    is_first[offsets[offsets < len(keys)]] = True
    key_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(list_sums(is_first, offsets, np.int64)).astype(np.int32),
        keys[is_first],
    )
    return pa.record_batch({"toxic": examples["toxic"], "keys": key_lists})


def _class_totals(counts: DataFrame) -> np.ndarray:
    return np.array(
        [total or 0 for total in counts.agg(*map(F.sum, CLASSES)).first()], float
    )


def _prune(
    counts: DataFrame, totals: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    """Add a ``kept`` flag for n-grams whose class counts pass a likelihood-ratio test corrected for multiple comparisons."""
    if not totals.all():
        return counts.withColumn("kept", F.lit(False))
    pooled_count = F.col("ordinary") + F.col("toxic")
    class_shares = (totals / totals.sum()).tolist()
    lifts = {
        name: F.col(name) / (pooled_count * share)
        for name, share in zip(CLASSES, class_shares, strict=True)
    }
    gain = 2 * sum(
        F.when(lift > 0, F.col(name) * F.log(lift)).otherwise(0)
        for name, lift in lifts.items()
    )
    gain = F.when(
        F.greatest(*lifts.values()) >= settings.min_ratio * F.least(*lifts.values()),
        gain,
    ).otherwise(0)
    gain_threshold = 2 * math.log(counts.count())
    candidates = (
        counts.select(gain.alias("gain"))
        .filter(F.col("gain") > gain_threshold)
        .orderBy(F.desc("gain"))
    )
    n_candidates, cutoff_gain = (
        candidates.limit(settings.max_entries + 1)
        .agg(F.count("*"), F.min("gain"))
        .first()
    )
    return counts.withColumn(
        "kept",
        gain > (cutoff_gain if n_candidates > settings.max_entries else gain_threshold),
    )


def _backoff_count(name: str, discount: float) -> Column:
    return F.when(F.col("kept"), F.least(name, F.lit(discount))).otherwise(F.col(name))


def _build_model(
    bigrams: DataFrame,
    unigrams: DataFrame,
    totals: np.ndarray,
    n_examples: dict[int, int],
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Collect retained n-grams, their contexts and hashed shared counts (all bounded in size) and normalise to probabilities."""
    discounted_cols = [
        (F.col(name) - _backoff_count(name, settings.discount)).alias(name)
        for name in CLASSES
    ]
    by_context = bigrams.groupBy(F.shiftright("key", 32).alias("key"))
    contexts = by_context.agg(
        F.bool_or("kept").alias("kept"), *(F.sum(name).alias(name) for name in CLASSES)
    )
    context_keys, context_totals = _collect_counts(contexts.filter("kept"))
    bigram_keys, bigram_counts = _collect_counts(
        bigrams.filter("kept").select("key", *discounted_cols)
    )
    unigram_keys, unigram_counts = _collect_counts(
        unigrams.filter("kept").select("key", *discounted_cols)
    )
    by_slot = unigrams.groupBy((F.col("key") % _SHARED_SLOTS).alias("key"))
    slots, slot_counts = _collect_counts(
        by_slot.agg(
            *(
                F.sum(_backoff_count(name, settings.discount)).alias(name)
                for name in CLASSES
            )
        )
    )

    context_idx = np.searchsorted(context_keys, bigram_keys >> 32)
    bigram_probs = bigram_counts / np.maximum(context_totals[context_idx], 1)
    backoff_weights = np.ones_like(context_totals)
    np.subtract.at(backoff_weights, context_idx, bigram_probs)
    unigram_probs = unigram_counts / np.maximum(totals, 1)
    shared_counts = np.full(
        _SHARED_SLOTS, settings.discount * max(len(slots), 1) / _SHARED_SLOTS
    )
    shared_counts[slots] += slot_counts.sum(axis=1) - settings.discount

    n_ordinary = n_examples.get(0, 0)
    n_toxic = n_examples.get(1, 0)
    return ToxicityModel(
        settings,
        prior_log_odds=math.log((min(n_toxic, n_ordinary) + 1) / (n_ordinary + 2)),
        shared=shared_counts / shared_counts.sum(),
        shared_weights=1 - unigram_probs.sum(axis=0),
        unigrams=Counts(KeyIndex(unigram_keys), unigram_probs),
        backoff_weights=Counts(KeyIndex(context_keys), backoff_weights),
        bigrams=Counts(KeyIndex(bigram_keys), bigram_probs),
    )


def _collect_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow().sort_by("key")
    return table["key"].to_numpy(), np.stack(
        [table[name].to_numpy() for name in CLASSES], axis=1
    ).astype(float)
