import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitwright.llm import arrays
from fitwright.llm.blocks import PacketFormat, sender_ids, shard_column, shard_of
from fitwright.llm.components import connected_components
from fitwright.llm.tasks import map_small_groups, numbers
from fitwright.llm.words import ASCII_LOWER, Words
from fitwright.sources.small_tables import create_local_df
from tests.llm import brute_force
from tests.support import collect_sorted_rows, settings_of

TEXTS = st.lists(st.text("aAb\x00é\xa0 \t\n\x1c", max_size=40), max_size=6)


def assert_hashed_one_to_one(values: list, hashes: np.ndarray) -> None:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_words_and_shingles_hash_one_to_one(texts, width):
    words = Words.split(pa.array(["ignored", *texts])[1:], ASCII_LOWER)
    expected = [brute_force.tokenize(text)[:-1] for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert_hashed_one_to_one(sum(expected, []), words.hashes())
    assert words.single_spaced()[0].tobytes().decode().split(" ")[:-1] == sum(
        expected, []
    )
    shingles = [
        tuple(tokens[n : n + width])
        for tokens in filter(None, expected)
        for n in range(max(len(tokens) - width + 1, 1))
    ]
    assert_hashed_one_to_one(shingles, words.shingles(width)[0])


def test_normalization_ignores_case_punctuation_and_invalid_utf8():
    # The invalid UTF-8 bytes are synthetic test data.
    texts = pa.array(["“ÉTÉ”—Rock,roll".encode(), "été rock".encode() + b"\xffroll"])
    words = Words.folded(texts.view(pa.string()))
    assert words.single_spaced()[0].tobytes().decode() == "été rock roll " * 2


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "\x00" * n for n in range(1, 20)
    ]
    assert_hashed_one_to_one(words, Words.split(pa.array([" ".join(words)])).hashes())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_rolling_min_and_hash_use_full_windows(values, width):
    windows = [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]
    unsigned = np.array(values, np.uint64)
    assert arrays.rolling_min(unsigned, width).tolist() == list(map(min, windows))
    assert_hashed_one_to_one(windows, arrays.rolling_hash(unsigned, width))


def test_spark_and_numpy_assign_same_shards(spark):
    keys = np.append(arrays.random_uint64(50), np.array([0, 2**64 - 1], np.uint64))
    df = create_local_df(spark, enumerate(keys.view(np.int64)), "n int, key bigint")
    shards_df = df.select("n", shard_column(F.col("key"), 1000))
    assert collect_sorted_rows(shards_df) == list(
        enumerate(shard_of(keys, 1000).tolist())
    )


def test_groups_are_not_split_by_arrow_batch_boundaries(spark):
    def compute_group_sizes(rows, bounds):
        return {"key": numbers(rows, "key")[bounds[:-1]], "size": np.diff(bounds)}

    keyed_df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            map_small_groups(
                keyed_df, "key", compute_group_sizes, "key bigint, size bigint"
            )
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_chain_and_star_components_are_labeled_with_min_id(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, n) for n in range(1000, 1500)),
    ]
    edges += [(7, 7), (5000, 5000), edges[0], edges[0][::-1]]
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    star_labels = dict.fromkeys([*range(1001, 1500), 2000], 1000)
    assert labels == dict.fromkeys(range(1, 200), 0) | star_labels


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1), st.binary())
    )
)
def test_packets_round_trip_records_in_stable_address_order(records):
    records += [(address, ~value, None) for address, value, _ in records]
    addresses, values = (
        np.array([record[n] for record in records], np.int64) for n in (0, 1)
    )
    texts = pa.array([text for _, _, text in records], pa.binary())
    packet_format = PacketFormat(value=np.int64, is_even=np.bool_, text=bytes)
    packets = pa.table(
        packet_format.pack(
            7, addresses, value=values, is_even=values % 2 == 0, text=texts
        )
    )

    sliced_packets = packets[1:]
    expected = sorted(
        (r for r in records if r[0] > addresses.min()), key=lambda r: r[0]
    )
    assert sender_ids(sliced_packets).tolist() == [7] * len(expected)
    assert packet_format.unpack(sliced_packets, "value").tolist() == [
        value for _, value, _ in expected
    ]
    assert packet_format.unpack(sliced_packets, "is_even").tolist() == [
        value % 2 == 0 for _, value, _ in expected
    ]
    assert packet_format.unpack(sliced_packets, "text").tolist() == [
        text for _, _, text in expected
    ]
