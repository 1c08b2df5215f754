import random

import numpy as np
import pytest

from fitwright.llm.mixing import (
    apply_mix,
    cyclic_weights,
    pivotal_round_pairs,
    plan_mix,
)
from fitwright.sources.small_tables import create_local_df
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows


def make_corpus(spark, rows):
    return documents(spark, rows, "source string")


def weights(spark, weight_by_source: dict):
    return create_local_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


@pytest.mark.parametrize(
    ("chances", "sizes"), [((0.3, 0.4), (5, 5)), ((0.8, 0.6), (100, 7))]
)
def test_pivotal_step_rounds_one_probability_and_preserves_weighted_sum_and_means(
    chances, sizes
):
    before, word_counts = (
        np.repeat([pair], 1000, axis=0).T for pair in (chances, sizes)
    )
    after = pivotal_round_pairs(before, word_counts, (np.arange(1000) + 0.5) / 1000)
    assert (
        np.isin(after, (0, 1)).any(axis=0).all() and ((after >= 0) & (after <= 1)).all()
    )
    assert (after * word_counts).sum(axis=0) == pytest.approx(np.dot(chances, sizes))
    assert after.mean(axis=1) == pytest.approx(chances, abs=1e-3)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus(
        spark,
        [(n, "", source) for n, source in enumerate([None, "b", "é", "B", "", "b"])],
    )
    actual = dict(cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert actual == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, None: 100, "c": 890, "empty": 0, "unweighted": 0}
    docs_df = make_corpus(
        spark, [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)]
    )
    plan_df = plan_mix(docs_df, weights(spark, {"a": 5, None: 2, "c": 1, "empty": 5}))
    actual = dict(plan_df.select("source", "target").collect())
    assert actual == pytest.approx(
        {"a": 30, None: 300, "c": 670, "empty": 0, "unweighted": 0}
    )


def test_multilevel_sampling_meets_targets_without_bias_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    docs_df = make_corpus(
        spark, [(n, "w " * rng.randrange(1, 60), "aabc"[n % 4]) for n in range(4000)]
    )
    weights_df = weights(spark, {"a": 1, "b": 5, "c": 2.2})
    plan_pdf = plan_mix(docs_df, weights_df, fan_in=8).toPandas()
    for _, source_pdf in plan_pdf.groupby("source"):
        target = source_pdf["target"].max()
        rate = source_pdf["target"].max() / source_pdf["size"].sum()
        assert abs(source_pdf["taken"].sum() - target) <= source_pdf["size"].max() / 2
        assert set(source_pdf["copies"]) == {int(rate), int(rate) + 1}
        for mask in (source_pdf["size"] < 30, source_pdf["doc_id"] < 2000):
            assert source_pdf["copies"][mask].mean() == pytest.approx(rate, abs=0.06)

    copies = sorted(zip(plan_pdf["doc_id"], plan_pdf["copies"], strict=True))
    assert (
        collect_sorted_rows(
            plan_mix(docs_df.repartition(5), weights_df, fan_in=8), "doc_id", "copies"
        )
        == copies
    )
    assert (
        collect_sorted_rows(
            plan_mix(docs_df, weights_df, fan_in=8, seed=1), "doc_id", "copies"
        )
        != copies
    )


def test_mix_handles_edge_cases_and_replicates_full_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "x"), (3, "w " * 10**6, "y")]
    docs_df = make_corpus(spark, [*rows, (None, "a", "x")])
    plan_df = plan_mix(docs_df, weights(spark, {"x": 1}))
    assert collect_sorted_rows(plan_df, "doc_id", "size", "taken") == [
        (1, 2, 6)
    ] * 2 + [(2, 0, 0), (3, 10**6, 0)]
    mixed_df = apply_mix(docs_df, plan_df)
    assert set(mixed_df.columns) == set(docs_df.columns)
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "copy_no") == [
        (1, "a b", n) for n in range(1, 7)
    ]
