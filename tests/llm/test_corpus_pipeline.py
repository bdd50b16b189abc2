import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridseer.llm.tables import SCHEMAS, read_corpus_table
from gridseer.session import create_local_dataframe
from gridseer.storage import files
from tests.llm.corpus import (
    to_multiset,
    random_text,
    brute_force_repeated_spans,
    replace_random_words,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import random_toxic_text

ITEM = random_text("item", 25)
PASSAGE = random_text("passage", 60)
INJECTED_DOCS = {
    100: random_toxic_text("unlabelled", 200),
    101: random_text(1, 150),
    102: replace_random_words(random_text(2, 150), 0, 1),
    103: f"{random_text(103, 100)} {PASSAGE}",
    104: f"{PASSAGE}.{random_text(104, 100)}",
    105: f"{random_text(105, 100)} {ITEM}",
    106: None,
    107: "",
    108: random_text("long", 50_000),
    None: random_text("no id", 50),
}


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    texts = {
        n: random_toxic_text(n, 150) if n % 4 == 0 else random_text(n, 150)
        for n in range(100)
    } | INJECTED_DOCS
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100)]
    tables = {"documents": [*rows, rows[3]], "labels": labels, "benchmark": [(1, ITEM)]}
    folder = tmp_path_factory.mktemp("corpus")
    for name, table_rows in tables.items():
        create_local_dataframe(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_its_injected_data(spark, corpus_folder, output):
    docs_df = input_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_folder, "documents")
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = files.write_parquet(
            stage(spark, docs_df, corpus_folder), f"{output}/{name}"
        )
        assert stage_df.dtypes == input_df.dtypes
        dropped_ids[name], docs_df = (
            sorted(
                doc_id
                for (doc_id,) in to_multiset(docs_df.select("doc_id"))
                - to_multiset(stage_df.select("doc_id"))
            ),
            stage_df,
        )
    assert dropped_ids == {
        "toxicity": list(range(0, 101, 4)),
        "near_duplicates": [3, 101, 102],
        "repeated_passages": [],
        "decontamination": [105],
    }
    remaining_text = INJECTED_DOCS[104].removeprefix(PASSAGE)
    assert to_multiset(docs_df.select("doc_id", "text")) - to_multiset(
        input_df.select("doc_id", "text")
    ) == {(104, remaining_text): 1}
    assert docs_df.filter("doc_id = 104").first().n_chars == len(remaining_text)

    mixed_df = corpus_pipeline.mixed_by_source(spark, docs_df, corpus_folder)
    assert dict(mixed_df.groupBy("source").agg(F.max("copy")).collect()) == {
        None: 1,
        "a": 3,
        "b": 3,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_folder, name, stage):
    assert (
        stage(
            spark,
            create_local_dataframe(spark, [], SCHEMAS["documents"]),
            corpus_folder,
        ).collect()
        == []
    )


def test_end_to_end_run_leaves_no_repeated_passages(spark, tiny_folder):
    rows = (
        corpus_pipeline.run(spark, tiny_folder)
        .filter("copy = 1")
        .select("doc_id", "text")
        .collect()
    )
    assert len(rows) > 80
    assert not any(
        spans
        for _, spans, _ in brute_force_repeated_spans(
            rows, 200, keep_first=True
        ).values()
    )
