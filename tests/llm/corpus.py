"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import duckdb
from pyspark.sql import functions as F

from gridseer.llm.tables import SCHEMAS
from gridseer.session import create_local_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "doc doc_ key bytes spans start score size copies copy rate block levels weight found plan".split()


def random_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_changes):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"other{rng.randrange(5)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows):
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_corpus_sql(folder, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return to_multiset(connection.sql(sql).fetchall())


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_jaccard_links(rows, shingle_size, threshold_pct):
    shingles = [shingle_set(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    n_links = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            n_links.update([i, j])
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles[index]), component_ids[index], n_links[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


def brute_force_repeated_spans(rows, min_bytes, keep_first):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    occurrences_by_window = defaultdict(list)
    for doc_id, data in sorted(encoded_texts.items()):
        for start in range(len(data) - min_bytes + 1):
            occurrences_by_window[data[start : start + min_bytes]].append(
                (doc_id, start)
            )
    removal_masks = {
        doc_id: bytearray(len(data)) for doc_id, data in encoded_texts.items()
    }
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            removal_masks[doc_id][start : start + min_bytes] = b"\1" * min_bytes
    result = {}
    for doc_id, data in encoded_texts.items():
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removal_masks[doc_id].__getitem__
            )
            if is_removed
        ]
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(data, removal_masks[doc_id], strict=True)
            if not is_removed
        )
        result[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            deduplicated,
        )
    return result
