"""End-to-end tests of each pipeline stage on typical, edge-case and empty corpora."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from spokehouse.llm.queries import read_table
from spokehouse.session import checkpoint
from tests.llm.support import replace_words, prose
from tests.support import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PASSAGE = prose("passage", 60)
UPPERCASE_TEXTS = {
    n: prose(n, 40).upper().replace(" ", "!! ") for n in [*range(40, 60), 100]
}
EDGE_CASE_TEXTS = {
    101: None,
    102: "",
    103: prose(1, 120),
    104: replace_words(prose(2, 120), 1, 1),
    105: f"{prose(105, 50)}\n{PASSAGE}",
    106: f"{PASSAGE}\n{prose(106, 50)}",
    107: prose(107, 3000),
    None: prose("no id", 80),
}


@pytest.fixture(scope="module")
def corpus(cluttered, frame, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: prose(n, 120) for n in range(40)} | UPPERCASE_TEXTS | EDGE_CASE_TEXTS
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "a", "b", None][index % 4],
            text and len(text) or None,
        )
        for index, (doc_id, text) in enumerate(texts.items())
    ]
    cluttered(DOCUMENT_SCHEMA, [*rows, rows[5]]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [*((n, int(n < 40), 0) for n in range(60)), (101, None, None)]
    frame(LABEL_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    results = [read_table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint(stage(spark, results[-1], corpus)))
    *stage_dfs, packed_df = results
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)

    id_counts = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    dropped_ids = [set(before - after) for before, after in pairwise(id_counts[:4])]
    assert dropped_ids == [{*range(40, 60), 100, 101, 102}, {103}, {5, 104}]
    trimmed_rows = collect_sorted_tuples(
        stage_dfs[2].filter("doc_id IN (105, 106)"), "doc_id", "text", "n_chars"
    )
    expected = {105: EDGE_CASE_TEXTS[105], 106: prose(106, 50)}
    assert trimmed_rows == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert (
        id_counts[4].keys() < id_counts[3].keys()
        and 1 < max(id_counts[4].values()) <= 3
    )
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == id_counts[4]
    )

    columns = "doc_id", "piece", "ids"
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus), *columns
    ) == collect_sorted_tuples(packed_df, *columns)


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame(DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
