"""End-to-end pipeline tests on a corpus with known test cases. Words and insults are synthetic."""

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from plumbline.llm import jobs
from plumbline.llm.token_files import TokenFiles
from plumbline.sources.store import Store
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import replace_random_words, generate_words
from tests.llm.test_tokens import library
from tests.llm.test_toxicity import text_of


@pytest.fixture
def write_tables(spark, corpus, tmp_path):
    def write(docs, labels, benchmark_items) -> str:
        tables = {
            "documents": corpus(docs),
            "labels": create_small_table(spark, labels, "doc_id long, toxic int"),
            "benchmark": create_small_table(
                spark, benchmark_items, "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, write_tables, tmp_path
):
    question = " ".join(generate_words(12, 900))
    original = generate_words(300, 901)
    texts = {i: text_of(i) for i in range(300)} | {
        301: " ".join(original),
        302: " ".join(replace_random_words(original, 2, 0)),
        303: text_of(1),
        304: f"{text_of(304)} {question.upper()}",
        305: text_of(305),
        306: None,
        307: "",
        308: " ".join(generate_words(20_000, 902)),
        None: text_of(309),
    }
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    input_dir = write_tables([*rows, rows[2]], labels, [(1, question)])
    output_dir = tmp_path / "out"

    result = (
        corpus_pipeline.run(spark, input_dir, str(output_dir))
        .orderBy("start")
        .collect()
    )

    stage_dfs = [
        Store(spark, output_dir).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == corpus([]).dtypes for df in stage_dfs)
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert set(texts) - set(non_toxic) == {*range(0, 300, 5), 305}
    assert non_toxic - deduplicated == Counter([2, 302, 303, 307])
    assert deduplicated - decontaminated == Counter([304])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) in (2, 3)
    assert Counter(row.doc_id for row in result) == mixed
    expected = [
        [*library(jobs.TOKENIZER)(texts[row.doc_id] or ""), 2] for row in result
    ]
    assert [
        ids.tolist() for ids in TokenFiles.open(str(output_dir / "tokens"))
    ] == expected

    resumed_df = corpus_pipeline.write_tokens(
        spark, stage_dfs[-1], input_dir, str(output_dir)
    )
    assert resumed_df.orderBy("start").collect() == result


def test_empty_tables_produce_no_tokens(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [], [])).collect() == []


def test_interrupted_run_resumes_at_each_stage_and_rejects_changed_input(
    spark, corpus, write_tables, tmp_path, monkeypatch
):
    labels = [(i, int(i % 5 == 0)) for i in range(60)]
    input_dir = write_tables([text_of(i) for i in range(60)], labels, [(1, text_of(7))])
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES
    interrupt = Mock(side_effect=InterruptedError)

    for next_stage, _ in stages[:-1]:
        patched_stages = [
            (name, stage if name == next_stage else interrupt) for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        with pytest.raises(InterruptedError):
            corpus_pipeline.run(spark, input_dir, output_dir)
        assert Store(spark, output_dir).has(next_stage)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    resumed_df, uninterrupted_df = (
        corpus_pipeline.run(spark, input_dir, path) for path in (output_dir, None)
    )
    assert sorted(resumed_df.collect()) == sorted(uninterrupted_df.collect()) != []
    corpus(["more"]).write.mode("append").parquet(f"{input_dir}/documents.parquet")
    monkeypatch.setattr(jobs, "TOXIC_FROM", 0.5)
    with pytest.raises(ValueError, match=r"other \['toxicity', 'documents'\]"):
        corpus_pipeline.run(spark, input_dir, output_dir)
