"""Predefined corpus queries. Each takes a Spark session and a directory with one ``{table}.parquet`` per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.llm.decontamination import find_leaks
from gridseer.llm.hamming_search import find_nearest_neighbours, binary_quantise
from gridseer.llm.html_extraction import extract_pages
from gridseer.llm.jaccard_join import JaccardJoinConfig, cluster_documents
from gridseer.llm.language_id import fit_language_model
from gridseer.llm.licenses import scan_licenses
from gridseer.llm.mixing import word_count
from gridseer.llm.recipes import (
    is_toxicity_holdout,
    mix_by_source,
    train_toxicity_model,
)
from gridseer.llm.staging import checkpoint_and_release
from gridseer.llm.suffix_dedup import SuffixDedupConfig, find_repeats
from gridseer.llm.tables import in_fold, read_corpus_table
from gridseer.session import ensure_min_parallelism


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the 20% holdout set are excluded from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    model = train_toxicity_model(docs, read_corpus_table(spark, corpus_dir, "labels"))
    scored = ensure_min_parallelism(docs.select("doc_id", "text")).withColumn(
        "found", model.score(F.col("text"))
    )
    return scored.select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.toxic_log_likelihood",
        "found.ordinary_log_likelihood",
    )


def license_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each license text match with its coverage and offsets. Documents with no match get a single row."""
    matches = scan_licenses(read_corpus_table(spark, corpus_dir, "documents"))
    renamed = matches.withColumnsRenamed({"start": "start_char", "end": "end_char"})
    return renamed.withColumn("spans", F.to_json("spans"))


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_documents(
        read_corpus_table(spark, corpus_dir, "documents"),
        JaccardJoinConfig(shingle_words=3, threshold=0.9),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binary_quantise(F.col("embedding")).alias("code")
    )
    return find_nearest_neighbours(codes, codes.filter("id % 100 = 0"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, using the margin as the score and flagging low-confidence predictions.

    The 25% holdout set is excluded when training the dictionaries.
    """
    docs = read_corpus_table(spark, corpus_dir, "documents")
    is_holdout = in_fold(2, n_folds=4)
    model = fit_language_model(docs.filter(~is_holdout))
    predictions = ensure_min_parallelism(docs.select("doc_id", "text")).withColumn(
        "found", model.identify(F.col("text"))
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("found.closest").alias("lang_pred"),
        F.col("found.margin").alias("score"),
        (F.col("found.lang") != F.col("found.closest")).alias("rejected"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    repeats = find_repeats(
        read_corpus_table(spark, corpus_dir, "documents"),
        SuffixDedupConfig(min_bytes=200, keep_first=False),
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the words sampled per document in a size-preserving corpus mix, with its source's size and target."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    mixed_docs = mix_by_source(
        checkpoint_and_release(
            docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        )
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_pages(read_corpus_table(spark, corpus_dir, "pages"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched item count, maximum coverage and match details."""
    leaks = find_leaks(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("leaks.item_id")).alias("n_items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.to_json("leaks").alias("leaks"),
    )
