"""Test source targets against iterative redistribution, and verify the sampling guarantees."""

import random
from collections import Counter, defaultdict

import pytest

from spokehouse.llm.mixing import (
    apply_mix,
    measure_documents,
    plan_mix,
    compute_source_targets,
)
from spokehouse.llm.queries import plan_cyclic_weight_mix
from tests.llm.support import prose
from tests.support import collect_sorted_tuples

DOCUMENT_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: int
) -> dict:
    targets = dict.fromkeys(sizes, 0)
    budget = budget_ratio * sum(sizes.values())
    uncapped_sources = {source for source in sizes if weights.get(source)}
    while uncapped_sources:
        scale = budget / sum(map(weights.get, uncapped_sources))
        capped_sources = {
            name
            for name in uncapped_sources
            if scale * weights[name] > max_epochs * sizes[name]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
        uncapped_sources -= capped_sources
    return targets


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 9.0])
def test_targets_match_iterative_redistribution(frame, share):
    rng = random.Random(share)
    sizes = {
        name: rng.choice([0, 5, 80, 900, 20_000]) for name in [None, *"abcdefghijklmn"]
    }
    weights = {name: rng.choice([0, 1, 2, 3.5]) for name in list(sizes)[:-1]}
    sources_df = frame("source string, source_size long", sizes.items())
    targets_df = compute_source_targets(
        sources_df, frame(WEIGHT_SCHEMA, weights.items()), share, 3
    )
    expected = compute_expected_targets(sizes, weights, share, 3)
    assert dict(collect_sorted_tuples(targets_df, "source", "target")) == pytest.approx(
        expected
    )


def test_takes_full_epochs_then_samples_to_within_half_a_document_of_target(
    cluttered, setting
):
    rng = random.Random(1)
    source_names = ["hot"] * 12 + ["Z", "Z", "a", "é", None, None, None]
    rows = [
        (n, prose(n, rng.randrange(60)), rng.choice(source_names)) for n in range(900)
    ]
    rows += [
        (900, None, "a"),
        (901, "", "wordless"),
        (None, "no\x0bid", "a"),
        *[rows[0]] * 200,
    ]
    docs_df = cluttered(
        "doc_id long, text string, source string", [*rows, (902, "x " * 9000, "hot")]
    )
    plan_df = plan_cyclic_weight_mix(docs_df)

    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(zip(["Z", "a", "hot", "wordless", "é", None], [1, 2, 3, 1, 2, 3]))
    assert sum(map(len, rows_by_source.values())) == len(rows) + 1
    assert sum(sizes.values()) == 9000 + sum(
        len((text or "").split()) for _, text, _ in rows
    )
    for source, target in compute_expected_targets(sizes, weights, 1.0, 3).items():
        source_rows, full_epochs = rows_by_source[source], target // (
            sizes[source] or 1
        )
        assert (source_rows[0].source_size, source_rows[0].target) == pytest.approx(
            (sizes[source], target)
        )
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )

    setting("spark.sql.shuffle.partitions", 1)
    assert collect_sorted_tuples(
        plan_cyclic_weight_mix(docs_df.repartition(5))
    ) == collect_sorted_tuples(plan_df)


def test_sampling_probability_follows_quality_weights(frame):
    qualities = [1.0, 3.0, None, float("nan"), -1.0]
    metrics_df = frame(
        DOCUMENT_METRICS_SCHEMA, [(n, "s", 1, qualities[n % 5]) for n in range(20_000)]
    )
    plan_df = plan_mix(metrics_df, frame(WEIGHT_SCHEMA, [("s", 1.0)]), share=0.1)
    sample_counts = Counter(
        doc_id % 5
        for (doc_id,) in collect_sorted_tuples(plan_df.filter("copies = 1"), "doc_id")
    )
    assert sample_counts.keys() == {0, 1} and sample_counts.total() == 2000
    # With exponential sampling keys, tripling the weight cubes the probability of exclusion.
    assert 1 - sample_counts[1] / 4000 == pytest.approx(
        (1 - sample_counts[0] / 4000) ** 3, abs=0.04
    )


def test_apply_mix_repeats_and_drops_rows_and_preserves_columns(documents, frame):
    docs_df = documents([(None, "n"), (1, "a"), (2, None), (3, "c"), (3, "c")])
    plan_df = frame(
        "doc_id long, copies int", [(None, 1), (1, 0), (2, 3), (3, 1), (3, 1)]
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_tuples(mixed_df, "doc_id") == list(zip([None, 2, 2, 2, 3, 3]))


def test_downweights_repetitive_text_and_handles_empty_input(frame):
    docs_df = frame(
        "doc_id long, text string, source string", [(1, "a a a b", "s"), (2, None, "s")]
    )
    assert collect_sorted_tuples(measure_documents(docs_df)) == [
        (1, "s", 4, 0.5),
        (2, "s", 0, None),
    ]
    assert plan_cyclic_weight_mix(docs_df.limit(0)).isEmpty()
