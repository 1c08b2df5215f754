from math import nan

import numpy as np
import pandas as pd
import pytest

from fitwright.operators import encoding, lookups, scaling
from fitwright.operators.components import PrincipalComponents
from fitwright.operators.encoding import Levels, OneHot
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("method", ["mean", "median"])
def test_impute_fills_integer_nulls_without_truncation(spark, method):
    rows = [(1, None, "a"), (2, nan, None), (None, None, "c")]
    df = spark.createDataFrame(rows, "n int, empty double, text string")
    imputed = scaling.impute(df, method)
    assert collect_sorted_rows(imputed) == [
        (1.0, None, "a"),
        (1.5, None, "c"),
        (2.0, None, None),
    ]


def test_impute_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="not 'mode'"):
        scaling.impute(spark.range(1), "mode")


def test_min_max_scales_constant_column_to_zero_and_does_not_clip(spark):
    train = spark.createDataFrame(
        [(2.0, 5.0), (4.0, 5.0), (nan, 5.0)], "x double, same double"
    )
    test = spark.createDataFrame([(3.0, 5.0), (8.0, 7.0), (None, None)], train.schema)
    scaled = scaling.fit_min_max(train, train.columns).transform(test)
    assert collect_sorted_rows(scaled) == [(None, None), (0.5, 0.0), (3.0, 2.0)]


def test_standard_scaler_uses_population_stddev_after_imputation(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "x double, same double"
    )
    scaled = scaling.fit_standard(df, df.columns).transform(df)
    imputed = scaling.fit_standard(df, df.columns, fill=True).transform(df)
    assert collect_sorted_rows(scaled) == [(None, 0.0), (-1.0, 0.0), (1.0, 0.0)]
    assert [x for x, _ in collect_sorted_rows(imputed)] == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )


def test_scaler_round_trips_through_parquet(spark, tmp_path):
    scaler = scaling.Scaler(
        {
            "b": scaling.ScalingParams(0.1, 0.2, 0.3),
            "a": scaling.ScalingParams(offset=None),
        }
    )
    scaler.to_table(spark).write.parquet(str(tmp_path / "scaler"))
    restored = scaling.Scaler.from_table(spark.read.parquet(str(tmp_path / "scaler")))
    assert list(restored.scales.items()) == list(scaler.scales.items())


@pytest.fixture(params=["inlined", "broadcast", "shuffled"])
def any_dictionary_size(request, monkeypatch, many_partitions):
    if request.param != "inlined":
        monkeypatch.setattr(encoding, "INLINE_BYTES", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(1, "b", "\U0001d518"), (2, "a", "Ａ"), (3, None, ""), (4, "C", "Ａ")]
    schema = "id int, c string, d string, e string"
    return spark.createDataFrame([(*row, None) for row in rows], schema)


def test_ordinal_encoding_uses_code_point_order_and_round_trips(
    any_dictionary_size, texts
):
    levels = Levels.fit(texts)
    encoded = levels.encode(texts)
    assert collect_sorted_rows(encoded, "id", "c", "d") == [
        (1, 2, 2),
        (2, 1, 1),
        (3, None, 0),
        (4, 0, 1),
    ]
    assert collect_sorted_rows(
        levels.decode(encoded, "c", {"c": "c"}), "id", "c"
    ) == collect_sorted_rows(texts, "id", "c")


def test_unseen_categories_encode_to_null(any_dictionary_size, texts):
    levels = Levels.fit(texts.where("id < 3"), ["c"])
    assert collect_sorted_rows(levels.encode(texts), "id", "c") == [
        (1, 1),
        (2, 0),
        (3, None),
        (4, None),
    ]


def test_one_hot_indices_match_dense_arrays(any_dictionary_size, texts):
    one_hot = OneHot(Levels.fit(texts))
    assert collect_sorted_rows(one_hot.as_slots(texts)) == [
        (1, 1, 3, None),
        (2, 0, 2, None),
        (3, None, None, None),
        (4, None, 2, None),
    ]
    arrays = [
        indicators
        for _, indicators in collect_sorted_rows(
            one_hot.as_array(texts), "id", "indicators"
        )
    ]
    assert arrays == [[0, 1, 0, 1], [1, 0, 1, 0], [0, 0, 0, 0], [0, 0, 1, 0]]


@pytest.mark.parametrize("drop_first", [True, False])
def test_one_hot_columns_match_pandas(texts, drop_first):
    encoded = OneHot(Levels.fit(texts), drop_first).as_columns(texts)
    expected = pd.get_dummies(texts.toPandas(), drop_first=drop_first, dtype="int32")
    pd.testing.assert_frame_equal(encoded.orderBy("id").toPandas(), expected)


def test_categories_differing_only_in_case_get_distinct_columns(spark):
    df = spark.createDataFrame([("Yes",), ("yes",)], "c string")
    assert OneHot(Levels.fit(df), drop_first=False).as_columns(df).columns == [
        "c_Yes",
        "c_yes_1",
    ]


def test_one_hot_raises_when_max_width_is_exceeded(texts):
    with pytest.raises(ValueError, match="use as_slots"):
        OneHot(Levels.fit(texts)).as_columns(texts, max_width=3)


def test_pca_matches_numpy_svd(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)) + 1e6
    pandas_df = pd.DataFrame(matrix, columns=list("abcd")).assign(e=1.0)
    df = spark.createDataFrame(pandas_df.reset_index())
    pca = PrincipalComponents.fit(df, list("abcde"))

    scaled = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    _, singular_values, vt = np.linalg.svd(scaled)
    components = [row * np.sign(row[np.abs(row).argmax()]) for row in vt[:2]]
    projected = pca.transform(df).orderBy("index").select("pc1", "pc2").toPandas()
    np.testing.assert_allclose(projected, scaled @ np.transpose(components), atol=1e-7)
    np.testing.assert_allclose(
        pca.variance_shares, (singular_values**2 / np.sum(singular_values**2))[:2]
    )
