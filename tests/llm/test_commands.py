"""End-to-end CLI tests in which each command reads the output of an earlier one."""

import pytest
from pyspark.errors import AnalysisException

from spokehouse.llm.__main__ import main
from spokehouse.llm.token_files import read_token_files
from spokehouse.llm.tokens import vocabulary_path
from tests.llm.support import replace_words, prose
from tests.support import collect_sorted_tuples


@pytest.fixture
def stored(frame, tmp_path):
    """Return a function that writes a named Parquet table and returns its path."""

    def write_table(name: str, schema: str, rows) -> str:
        frame(schema, rows).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(tmp_path):
    """Return a function that runs a CLI command and returns its output path."""

    def run_command(command: str, input_path: str, *options) -> str:
        main([command, input_path, f"{tmp_path}/{command}", *map(str, options)])
        return f"{tmp_path}/{command}"

    return run_command


def test_archives_extracts_and_deduplicates_pages(spark, stored, run):
    texts = [
        prose(0, 200),
        prose(1, 200),
        prose(0, 200),
        replace_words(prose(1, 200), 0, 1),
    ]
    rows = [
        (n, f"http://a.example/{n}", f"<article><p>{text}")
        for n, text in enumerate(texts)
    ]
    pages_path = stored("pages", "page_id long, url string, html string", rows)
    records_df = spark.read.parquet(run("read-archive", run("archive", pages_path)))
    assert dict(records_df.groupBy("record_type").count().collect()) == {
        "response": 3,
        "revisit": 1,
    }

    line_deduped_path = run("dedup-lines", run("extract", pages_path))
    deduped_df = spark.read.parquet(run("dedup-documents", line_deduped_path))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, texts[1]),
        (2, ""),
    ]
    clusters_df = spark.read.parquet(run("match-fingerprints", line_deduped_path))
    assert collect_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_filters_mixes_packs_and_tokenizes_rated_documents(spark, stored, run):
    # Documents with odd IDs are synthetic spam.
    rows = [(n, prose(n, 30) + " $$$ buy now" * (n % 2 * 20), "web") for n in range(60)]
    docs_path = stored("docs", "doc_id long, text string, source string", rows)
    ratings_path = stored(
        "ratings", "doc_id long, grade int", [(n, 1 - n % 2) for n in range(40)]
    )
    weights_path = stored("weights", "source string, weight double", [("web", 1.0)])
    filtered_path = run(
        "keep-good", docs_path, "--ratings", ratings_path, "--min-grade", 1
    )
    mixed_path = run("mix", filtered_path, "--weights", weights_path, "--share", 2)

    tokenizer_args = "--vocabulary", vocabulary_path("byte_bpe_50k.json"), "--end-id", 0
    sequences = spark.read.parquet(run("pack", mixed_path, *tokenizer_args)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == sorted(
        [*range(0, 60, 2)] * 2
    )
    tokenized_rows = read_token_files(
        spark, run("tokenize", mixed_path, *tokenizer_args)
    ).collect()
    assert sum(row.n_tokens for row in tokenized_rows) == sum(
        sum(row.lengths) for row in sequences
    )


def test_search_writes_results_and_refuses_to_overwrite(spark, stored, run):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 1.0])]
    vectors_path = stored("vectors", "vec_id long, embedding array<double>", rows)
    results_df = spark.read.parquet(
        run("search", vectors_path, "--queries", vectors_path, "--neighbours", 1)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("search", vectors_path, "--queries", vectors_path)
    assert collect_sorted_tuples(results_df, "query_id", "vec_id", "score") == [
        (1, 2, 2.0),
        (2, 1, 2.0),
        (3, 2, 1.0),
    ]
