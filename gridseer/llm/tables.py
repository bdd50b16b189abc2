"""Corpus table schemas, loading and train/holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.session import to_struct_type
from gridseer.sources.tables import read_table
from gridseer.storage import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``{corpus_dir}/{table_name}.parquet`` and validate it against its declared schema."""
    return read_table(
        spark,
        files.safe_join_path(corpus_dir, f"{table_name}.parquet"),
        to_struct_type(SCHEMAS[table_name]),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
