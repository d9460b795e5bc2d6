"""Jobs that run the corpus operators on the tables in `data_dir` with production settings.

They read `documents` (doc_id, text, source), `labels` (doc_id, toxic, quality), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding, label). Reports contain checksums, not texts.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from plumbline.llm.decontamination import Decontaminator
from plumbline.llm.embedding_dedup import CosineJoin
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.mixing import SourceMixer
from plumbline.llm.periodic_runs import collapse_runs, longest_run
from plumbline.llm.quality import QualityClassifier
from plumbline.llm.sharding import assign_shards
from plumbline.llm.substring_dedup import remove_repeated_passages
from plumbline.llm.support.tables import text_or_empty
from plumbline.llm.token_counts import count_tokens
from plumbline.llm.token_files import write_token_files
from plumbline.llm.tokenizer import Tokenizer
from plumbline.llm.toxicity import ToxicityModel, fit_toxicity
from plumbline.llm.whitening import Whitener
from plumbline.sources.scratch import new_scratch_path
from plumbline.sources.store import Store
from plumbline.sources.tables import read_table

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.3
QUALITY_THRESHOLD = 0.3


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = END_ID,
) -> DataFrame:
    """Write the documents to binary token files, then read back a summary of each document."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster same-label embeddings by cosine similarity and flag one per cluster to keep."""
    return CosineJoin(threshold).components(read_table(spark, data_dir, "embeddings"))


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 16,
) -> DataFrame:
    """Project embeddings onto their top whitened components and save the `whitening` model."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = Whitener(components).fit(embeddings)
    Store(spark, output_dir).save_model("whitening", model)
    return model.transform(embeddings).drop("embedding")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    checksum = crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards, checksum
    ).select(
        *["doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so the mix follows `SOURCE_WEIGHTS`."""
    mixer = SourceMixer(SOURCE_WEIGHTS, budget, max_repeats, seed)
    plan = mixer.plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontaminator(window, k=(window + 1) // 2).report(docs, benchmark)
    return report.select(
        *["doc_id", "n_words", "n_hit"],
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by word n-gram similarity and return their cluster ids and link counts."""
    return JaccardJoin(n, threshold).classes(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Tokenizer(tokenizer)
    )
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(docs, data_dir).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document on text alone."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(parts=5, part=0)
    model = QualityClassifier().fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, min_words: int = 6, min_repeats: float = 4.0
) -> DataFrame:
    """Collapse consecutive repeats within each document and summarize the result."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_periodic_runs(collapse_runs(docs, min_words, min_repeats))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages that also appear in an earlier document and summarize the result."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"), window)
    return deduped.select(
        "doc_id", "n_words", "n_removed", _words_checksum().alias("kept_sha256")
    )


def summarize_periodic_runs(collapsed: DataFrame) -> DataFrame:
    """Return each collapsed document's run count, longest run, and run and text checksums."""
    lines = expr(
        "transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n')"
    )
    return collapsed.withColumn("longest", longest_run("runs")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        _words_checksum().alias("collapsed_sha256"),
        "n_dropped",
    )


def write_and_summarize_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = END_ID,
    resume: bool = False,
) -> DataFrame:
    """Write `tokens` under the output directory; return doc_id, start, n_tokens and ids_crc32."""
    spark = docs.sparkSession
    tokens_dir = (
        f"{output_dir}/tokens" if output_dir else new_scratch_path(spark, "tokens")
    )
    corpus = write_token_files(
        docs, tokens_dir, Tokenizer(tokenizer), end_id, resume=resume
    )
    log.info("wrote the tokens of %d documents to %s", len(corpus), corpus.folder)
    checksum = crc32("ids").alias("ids_crc32")
    return corpus.read(spark, packed=True).select(
        "doc_id", "start", "n_tokens", checksum
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labeled documents, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def _is_held_out(parts: int = 4, part: int = 2) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % parts).eqNullSafe(part)


def _words_checksum() -> Column:
    """Return the SHA-256 of `text` with whitespace trimmed and collapsed to single spaces."""
    return sha2(
        trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


JOBS = (
    toxicity_scores,
    quality_scores,
    periodic_runs,
    near_duplicates,
    whitened_embeddings,
    embedding_duplicates,
    repeated_passages,
    benchmark_contamination,
    source_mix,
    token_counts,
    balanced_shards,
    token_files,
)
