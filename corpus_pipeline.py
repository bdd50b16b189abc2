"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes a SparkSession, the output of the previous stage, and the corpus directory that contains the
``labels`` and ``benchmark`` tables. Extra document columns are passed through, and empty input gives empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.llm.decontamination import drop_contaminated
from gridseer.llm.jaccard_join import drop_near_duplicates
from gridseer.llm.mixing import explode_copies, word_count
from gridseer.llm.recipes import mix_by_source, train_toxicity_model
from gridseer.llm.staging import checkpoint_and_release, checkpoint_result
from gridseer.llm.suffix_dedup import remove_repeats
from gridseer.llm.tables import read_corpus_table
from gridseer.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that models trained on ``labels`` flag as toxic. Null or empty texts and duplicates are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Null ids sort last. Texts without words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every 200-byte passage and recompute ``n_chars``.

    Documents left empty are dropped. Null and already empty texts are kept, and duplicate rows count as one document.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null or empty texts and duplicates are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, with its ``size`` in words and its ``copy`` number.

    Existing columns that share a name with an output of ``mix_by_source`` are overwritten. A null source is treated as
    a separate source, texts without words are excluded, and duplicate rows get the same number of copies.
    """
    return explode_copies(
        mix_by_source(docs.withColumn("size", word_count(F.col("text"))))
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("source_mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the checkpoint directory as Parquet and read back."""
    return checkpoint_result(spark, partial(_apply_stages, spark, sf_dir))


def _apply_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = checkpoint_and_release(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
