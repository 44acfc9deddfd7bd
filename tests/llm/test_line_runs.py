"""Test removal of repeated line runs against a brute-force scan of every line range."""

import random
import re

import pytest

from spokehouse.llm.line_runs import remove_repeated_runs
from tests.support import get_final_plan, collect_sorted_tuples


def deduplicate_lines_brute_force(rows, min_lines: int, min_chars: int) -> list[tuple]:
    seen_runs, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:end]
                )
                if run in seen_runs and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(nonblank_indices[start:end])
                seen_runs.add(run)
        remaining_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        result.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return result


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(3, 200), (1, 200), (2, 200), (4, 12)]
)
def test_deduplication_matches_brute_force(documents, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "cc",
        "é🚲",
        "five5",
        "seven77",
        "a line of many letters",
    ]
    texts = ("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150))
    rows = list(zip(rng.sample(range(-500, 500), 150), texts))
    deduped_df = remove_repeated_runs(documents(rows), min_lines, min_chars)
    actual = collect_sorted_tuples(deduped_df, "doc_id", "text", "lines_removed")
    assert actual == deduplicate_lines_brute_force(rows, min_lines, min_chars)


def test_detects_run_whose_lines_first_occur_elsewhere(documents):
    rows = [(1, "c\nb\na"), (2, "x\na\nb\nc\ny"), (3, "z\na\n\nb\nc\ny\nb")]
    actual = collect_sorted_tuples(
        remove_repeated_runs(documents(rows)), "doc_id", "text"
    )
    assert actual == [*rows[:2], (3, "z\n\nb")]


def test_handles_edge_cases_and_preserves_other_columns(documents):
    long_text = "\n".join(f"line {index}" for index in range(50_000))
    run = "x\ny\nz"
    rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text}\nend"),
        (5, run),
    ]
    docs_df = documents(rows)
    deduped_df = remove_repeated_runs(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "lines_removed"]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *rows[:5],
        (4, "end"),
        (5, ""),
    ]
    assert set(collect_sorted_tuples(deduped_df, "lines", "document")) == {
        ("lines", "document")
    }
    assert not re.search("Python|Pandas|Arrow", get_final_plan(deduped_df))


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_runs(documents([])).isEmpty()


def test_result_can_be_written_directly_to_parquet(spark, documents, tmp_path):
    documents([(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).write.parquet(f"{tmp_path}/docs")
    remove_repeated_runs(spark.read.parquet(f"{tmp_path}/docs")).write.parquet(
        f"{tmp_path}/out"
    )
    actual = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "text", "lines_removed"
    )
    assert actual == [(1, "a\nb\nc", 0), (2, "d", 3)]
