"""Turn raw documents into token files: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents`, `labels` and `benchmark`.
All stages but the last preserve the input schema. See the operators' docstrings for how they handle
nulls, empty texts and duplicate rows; empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import resolve_output_folder
from tidemark.llm import jobs
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.minhash import MinHashConfig
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(docs, jobs.build_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or re-parameterised."""
    return drop_contaminated(docs, jobs.load_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each document appears zero, one or two times."""
    return jobs.build_default_mix(docs).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files in the shared folder and return a listing of their contents."""
    return jobs.export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    folder = resolve_output_folder(spark, "corpus_pipeline", None)
    docs = jobs.load_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet((folder / stage_name).path)
        docs = spark.read.parquet((folder / stage_name).path)
    return docs
