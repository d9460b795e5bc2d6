"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. Edge cases follow each operator's documentation: null text is treated as empty,
long text is not truncated, rows with a null id are filtered on their text but never count as
duplicates, one row is kept when several share an id, and empty input produces no tokens.

    spark-submit --py-files plumbline.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm import jobs
from plumbline.llm.decontamination import Decontaminator
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.mixing import SourceMixer
from plumbline.llm.tokenizer import Tokenizer
from plumbline.session import build_session
from plumbline.sources import files
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `labels` and drop documents that score 0.3 or higher."""
    return jobs.train_toxicity_model(docs, sf_dir).clean(docs, jobs.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 5-gram Jaccard similarity >= 0.8 and keep each cluster's smallest id."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in `benchmark`."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving its id."""
    return SourceMixer(jobs.SOURCE_WEIGHTS).mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return jobs.write_and_summarize_tokens(docs, output_dir, resume=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def _get_run_metadata(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Return the stage settings and a fingerprint of each table's file paths, sizes and mtimes."""
    metadata = {
        "toxicity": str(jobs.TOXIC_FROM),
        "near_duplicates": repr(JaccardJoin()),
        "decontamination": repr(Decontaminator()),
        "source_mix": repr(SourceMixer(jobs.SOURCE_WEIGHTS)),
        "token_files": f"{Tokenizer(jobs.TOKENIZER).digest} {jobs.END_ID}",
    }
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    for table in ("documents", "labels", "benchmark"):
        hashes_df = (
            read_table(spark, sf_dir, table)
            .selectExpr(f"{file_hash} AS file")
            .distinct()
        )
        metadata[table] = str(hashes_df.selectExpr("bit_xor(file)").first()[0])
    return metadata


def _init_output_folder(spark: SparkSession, sf_dir: str, folder: str) -> None:
    """Write run metadata to the output folder, raising ValueError if existing metadata differs."""
    path = f"{folder}/_run.json"
    metadata = _get_run_metadata(spark, sf_dir)
    try:
        files.write_text(spark, path, json.dumps(metadata))
    except FileExistsError:
        previous = json.loads(files.read_text(spark, path))
        if changed := [
            key for key, value in metadata.items() if previous.get(key) != value
        ]:
            raise ValueError(
                f"{folder} holds a run with other {changed}; use a new one"
            ) from None


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpoint each to Parquet and return the final result.

    Token files are written to `tokens` in the same output directory, which defaults to a new one
    under the checkpoint directory. Passing the directory of an interrupted run resumes after its
    last completed stage, or raises ValueError if the input tables or settings have changed.
    """
    store = Store(spark, output_dir)
    if output_dir:
        _init_output_folder(spark, sf_dir, store.folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"output_dir": store.folder} if stage is write_tokens else {}
        docs = store.cached(name, partial(stage, spark, docs, sf_dir, **stage_kwargs))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "output", help="a shared folder for the stages' results and the tokens"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output).show()
