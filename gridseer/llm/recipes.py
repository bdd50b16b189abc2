"""Training and mixing recipes shared by the predefined queries and the corpus pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.llm.documents import unique_column_name
from gridseer.llm.mixing import (
    MixingConfig,
    mix_documents,
    allocate_by_weight,
    sum_sizes_by,
)
from gridseer.llm.tables import in_fold
from gridseer.llm.toxicity import ToxicityModel, fit_toxicity_model
from gridseer.operators.joins import join_lookup
from gridseer.session import create_local_dataframe

# Assigned round-robin to sources sorted by name, nulls last.
SOURCE_WEIGHTS = (1, 2, 3)


def is_toxicity_holdout() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate toxicity scores."""
    return in_fold(0, n_folds=5)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on all labels outside the holdout set."""
    return fit_toxicity_model(docs, labels.filter(~is_toxicity_holdout()))


def mix_by_source(docs: DataFrame, config: MixingConfig = MixingConfig()) -> DataFrame:
    """Mix documents according to ``SOURCE_WEIGHTS``, preserving the corpus's total ``size``.

    Adds the columns from ``mix_documents``, plus the ``source_size`` and ``target`` of each row's source.
    """
    sizes = sum_sizes_by(docs, "source")
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(SOURCE_WEIGHTS),
        )
    )
    targets = allocate_by_weight(sizes, weights, sum(sizes.values()), config.max_copies)
    mixed_docs = mix_documents(docs, {"source": targets}, config).drop(
        "source_size", "target"
    )

    # Wrap the join key in an array to make the join null-safe, so documents with a null source also match.
    join_key = unique_column_name(mixed_docs, "key")
    rows = [([source], size, targets[source]) for source, size in sizes.items()]
    source_lookup = create_local_dataframe(
        docs.sparkSession,
        rows,
        f"{join_key} array<string>, source_size long, target double",
    )
    return join_lookup(
        mixed_docs.withColumn(join_key, F.array("source")),
        source_lookup,
        [join_key],
        at_most=len(rows),
    ).drop(join_key)
