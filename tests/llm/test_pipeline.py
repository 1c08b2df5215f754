import random

from corpus_pipeline import STAGES
from fitwright.llm.tasks import checkpoint_to_storage
from fitwright.sources.small_tables import create_local_df
from tests.llm.corpora import documents, replace_random_words, generate_prose, words
from tests.support import collect_sorted_rows


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    item = generate_prose(rng, 30)
    clean_texts = [generate_prose(rng, 200) for _ in range(120)]
    # The low-quality texts are synthetic test data.
    dropped_texts_by_stage = {
        "quality": [None, "", *("$$$ ".join(words(rng, 80)) for _ in range(12))],
        "exact_dedup": [clean_texts[0], clean_texts[1].replace(" ", "\n")],
        "near_dedup": [
            replace_random_words(rng, clean_texts[2], 2),
            replace_random_words(rng, clean_texts[2], 1),
        ],
        "decontamination": [f"{generate_prose(rng, 20_000)} {item}"],
    }
    drop_stages = [None] * len(clean_texts) + [
        name for name, texts in dropped_texts_by_stage.items() for _ in texts
    ]
    texts = sum(dropped_texts_by_stage.values(), clean_texts)
    rows = [(n, text, ("a", "b", None)[n % 3]) for n, text in enumerate(texts)]
    docs_df = documents(
        spark, [*rows, rows[5], (None, clean_texts[6], "a")], "source string"
    )
    benchmark_df = create_local_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    expected_dtypes, remaining_ids = docs_df.dtypes, set(range(len(rows)))
    for name, stage in STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= {
            n for n, drop_stage in enumerate(drop_stages) if drop_stage == name
        }
        assert docs_df.dtypes == expected_dtypes
        assert set(collect_sorted_rows(docs_df, "doc_id", "text", "source")) == {
            rows[n] for n in remaining_ids
        }, name
    assert docs_df.count() == len(clean_texts)

    mixed_df = STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "a": 75,
        "b": 30,
        None: 15,
    }
