"""Test the corpus jobs on sample tables against SQL definitions, reference libraries and held-out labels."""

import hashlib
import zlib

import numpy as np
import pytest

from plumbline.llm import jobs
from plumbline.llm.__main__ import main
from plumbline.llm.definitions import load_sql_definition
from plumbline.llm.token_files import TokenFiles
from plumbline.sources.store import Store
from tests.llm.corpora import collect_by_id, words_of
from tests.llm.test_periodic_runs import report_of
from tests.llm.test_tokens import library
from tests.support import assert_close, assert_same_rows, by_key

JOBS_WITH_REFERENCE = [
    "benchmark_contamination",
    "embedding_duplicates",
    "near_duplicates",
    "repeated_passages",
]


@pytest.fixture
def sample(tables_named):
    return tables_named("sf0.01")


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_sql_definition(spark, sample, name):
    assert_same_rows(
        getattr(jobs, name)(spark, sample.folder),
        sample.query(load_sql_definition(name)),
    )


def test_checksums_match_hashlib(spark, corpus, tmp_path):
    corpus(["a b\té c", " x\na b  é\ry "]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = corpus([(10, "A B"), (9, "b é")]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    passages = collect_by_id(jobs.repeated_passages(spark, str(tmp_path), window=3))
    contamination = collect_by_id(jobs.benchmark_contamination(spark, str(tmp_path)))

    expected = [
        hashlib.sha256(text.encode()).hexdigest() for text in ("a b é c", "x y", "10,9")
    ]
    assert [
        passages[0].kept_sha256,
        passages[1].kept_sha256,
        contamination[1].items_sha256,
    ] == expected


def test_token_counts_and_files_match_reference_tokenizer(spark, sample, tmp_path):
    counts = by_key(jobs.token_counts(spark, sample.folder))
    main(["token_files", "--data", sample.folder, "--output", str(tmp_path)])

    encode = library(jobs.TOKENIZER)
    token_ids = sample.frame("documents").text.map(
        lambda text: np.array([*encode(text), 2], "<u4")
    )
    lengths = token_ids.map(len)
    manifest = by_key(Store(spark, tmp_path).read("token_files"))
    assert (counts.n_tokens == lengths - 1).all() and (
        counts.over_limit == (lengths > 2049)
    ).all()
    assert (manifest.n_tokens == lengths).all() and (
        manifest.start == lengths.cumsum() - lengths
    ).all()
    assert (manifest.ids_crc32 == token_ids.map(zlib.crc32)).all()
    assert len(TokenFiles.open(str(tmp_path / "tokens"))) == len(token_ids)


def test_shards_are_balanced_and_include_checksums(spark, sample):
    result = by_key(jobs.balanced_shards(spark, sample.folder))

    texts = sample.frame("documents").text
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (result.text_crc32 == texts.str.encode("utf-8").map(zlib.crc32)).all()
    assert (result.groupby(texts).shard.nunique() == 1).all()
    assert len(shard_sizes) == 8 and shard_sizes.max() < 1.001 * shard_sizes.min()


def test_source_mix_approximates_weighted_targets(spark, sample):
    by_source = by_key(jobs.source_mix(spark, sample.folder)).groupby("source")

    total_words = sample.frame("documents").text.map(words_of).map(len).sum()
    targets = by_source.target.first()
    weights = np.resize([5, 2, 1], by_source.ngroups)
    target_per_weight = (targets / weights)[targets < 3 * by_source.source_size.first()]
    assert_close(
        [targets.sum(), target_per_weight.min()], [total_words, target_per_weight.max()]
    )
    assert_close(by_source.taken.sum(), targets, rtol=0.1)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, sample):
    result = by_key(jobs.toxicity_scores(spark, sample.folder))

    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % key) % 4 == 2 for key in result.index
    ]
    holdout = result[result.held_out].join(sample.frame("labels"), how="inner")
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives >= 0.7 * holdout.toxic.sum()
        and true_positives >= 0.7 * holdout.predicted.sum()
    )


def test_quality_scores_separate_classes_on_held_out_labels(spark, sample):
    result = by_key(jobs.quality_scores(spark, sample.folder))

    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % key) % 5 == 0 for key in result.index
    ]
    holdout = result[result.held_out].join(sample.frame("labels"), how="inner")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.8
    scores = holdout.groupby("quality").score
    assert scores.max()[0] < scores.quantile(0.05)[1]


def test_whitened_embeddings_have_identity_covariance(spark, sample):
    whitened = np.stack(by_key(jobs.whitened_embeddings(spark, sample.folder)).whitened)

    assert len(whitened) == len(sample.query("FROM embeddings"))
    assert_close(np.cov(np.unique(whitened, axis=0).T, ddof=0), np.eye(16))


def test_periodic_runs_report_matches_brute_force(spark, tables_named):
    tables = tables_named("sf0.001")

    result = collect_by_id(jobs.periodic_runs(spark, tables.folder))

    expected = tables.frame("documents").text.map(words_of).map(report_of)
    assert {doc_id: row[1:] for doc_id, row in result.items()} == expected.to_dict()
