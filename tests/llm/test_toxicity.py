import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridseer.llm import queries
from gridseer.llm.recipes import is_toxicity_holdout, train_toxicity_model
from gridseer.llm.tables import read_corpus_table
from gridseer.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity_model
from gridseer.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

# Made-up insults used as toxic tokens in these tests.
INSULTS = ["grumblox", "grumblet", "snarf", "zoggle"]


def random_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = random_text(seed, n_words).split()
    return " ".join(
        rng.choice(INSULTS) if i % 25 == 3 else word for i, word in enumerate(words)
    )


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))["score"]
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, random_toxic_text(n, 150) if n % 4 == 0 else random_text(n, 150))
        for n in range(200)
    ]
    rows += [
        (200 + n, f"{random_toxic_text('copied', 100)} harmless {n}") for n in range(40)
    ]
    rows += [(300, None), (301, ""), (None, "no id"), rows[0]]
    labels = [(n, int(n % 4 == 0 or n >= 200)) for n in range(240)]
    labels += [
        (300, 1),
        (301, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (3, 0),
        (999, 1),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "toxic", F.lit(1)
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_classifies_unseen_texts_of_any_length(spark, model):
    lengths = (30, 300, 100_000)
    assert (
        min(score_texts(spark, model, [random_toxic_text("new", n) for n in lengths]))
        > 0.9
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [None, "", "?!", *(random_text("new", n) for n in lengths)],
            )
        )
        < 0.5
    )


def test_detects_insults_despite_case_punctuation_and_suffix_changes(spark, model):
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    f"{random_text(1, 20)} {word}"
                    for word in ("“SNARF”!!", "grumblings")
                ],
            )
        )
        > 0.5
    )


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, model):
    assert score_texts(spark, model, ["harmless harmless"])[0] < 0.5


def test_token_probabilities_sum_to_one_for_both_classes(model):
    # Use one token per bucket of the shared table, including every token that has its own counts.
    tokens = np.arange(len(model.shared))
    known_tokens = np.concatenate(
        [model.unigrams.index.keys, model.bigrams.index.keys & 0xFFFFFFFF]
    )
    tokens[known_tokens % len(tokens)] = known_tokens
    for context in [12345, *model.backoff_weights.index.keys[:3]]:
        assert model.probabilities(np.full(len(tokens), context), tokens).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_model_respects_size_limits(training):
    small_model = fit_toxicity_model(
        *training, ToxicitySettings(max_examples=30, max_entries=2)
    )
    assert (
        0 < len(small_model.unigrams.values) <= 2
        and len(small_model.bigrams.values) <= 2
    )


def test_drop_toxic_removes_toxic_rows_and_preserves_others(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, random_text(3, 50)),
        (4, random_text(4, 50)),
        (4, random_text(4, 50)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (4, random_toxic_text(5, 50))])
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, clean_rows))
    )
    assert drop_toxic(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (4, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, training, labels):
    degenerate_model = fit_toxicity_model(training[0], make_labels_df(spark, labels))
    assert all(
        0 <= score < 0.5
        for score in score_texts(
            spark, degenerate_model, [None, random_toxic_text(1, 50)]
        )
    )


def test_holdout_labels_do_not_affect_training(spark, training):
    docs, labels = training
    flipped_labels = labels.withColumn(
        "toxic",
        F.when(is_toxicity_holdout(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    texts = [random_toxic_text(7, 60), random_text(8, 60)]
    assert score_texts(
        spark, train_toxicity_model(docs, flipped_labels), texts
    ) == score_texts(spark, train_toxicity_model(docs, labels), texts)


def test_holdout_recall_and_specificity_on_sample_data(spark, sample_folder):
    labels = read_corpus_table(spark, sample_folder, "labels")
    scored_df = queries.toxicity_scores(spark, sample_folder).join(labels, "doc_id")
    confusion_matrix = to_multiset(
        scored_df.filter("held_out").select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
