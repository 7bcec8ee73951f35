"""Corpus jobs. Each is called as `job(spark, data_dir)`, runs one operator on a full table and returns a summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.llm.decontamination import flag_contaminated
from tidemark.llm.minhash import MinHashConfig
from tidemark.llm.mixing import MixResult, mix_sources
from tidemark.llm.near_dedup import find_near_duplicates
from tidemark.llm.pii import PATTERN_KINDS, detect_pii, train_tagger
from tidemark.llm.pii_examples import create_labelled_examples
from tidemark.llm.substring_dedup import remove_repeated_substrings
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import resolve_tokenizer_path
from tidemark.llm.toxicity import SeverityModel, score_toxicity, train_severity_model
from tidemark.llm.vector_search import quantize, top_k
from tidemark.llm.warc import read_archive, write_archive
from tidemark.sources.tables import table_location, repartition_if_few_splits

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with all its columns."""
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    location = table_location(spark, data_dir, "documents")
    return repartition_if_few_splits(spark.read.parquet(location.path), location)


def build_default_mix(docs: DataFrame) -> MixResult:
    """Mix sources weighted 5, 2, 1, 5, ... in name order, with a budget of 150% of the corpus and up to two epochs."""
    weights = F.get(F.lit([5, 2, 1]), F.col("source_rank") % 3)
    return mix_sources(docs, weights, budget_share=1.5, max_epochs=2)


def build_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on `labels`. If its `toxic` column is a binary flag, severity ranges from 0 to 3."""
    docs = load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels")
    return train_severity_model(docs, labels, grade_col="toxic", flag_levels=3)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's `start`, `n_tokens` and the CRC-32 of its token ids."""
    path = resolve_output_folder(docs.sparkSession, "token_files", output).path
    write_token_files(
        docs,
        path,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        end_id=EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return build_default_mix(load_documents(spark, data_dir)).shares()


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top `k` other vectors by inner product for each embedding whose id is divisible by 100."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"), k)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary token files and return a summary of their contents."""
    return export_tokens(
        load_corpus_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the model's context length."""
    counts_df = count_tokens(
        load_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    n_bytes_sql = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes_sql, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based matches."""
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = detect_pii(
        load_documents(spark, data_dir), train_tagger(create_labelled_examples(spark))
    )
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def web_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as indexed WARC files, then read the records back by URL."""
    pages = load_corpus_table(spark, data_dir, "pages")
    path = resolve_output_folder(spark, "web_archive", output).path
    write_archive(pages, path)
    return read_archive(pages, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    scored = score_toxicity(
        load_documents(spark, data_dir), build_severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "toxic", "severity", "grade")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        load_documents(spark, data_dir), load_corpus_table(spark, data_dir, "benchmark")
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, with a digest of the deduplicated content."""
    return remove_repeated_substrings(
        load_documents(spark, data_dir), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep from each cluster."""
    return find_near_duplicates(
        load_documents(spark, data_dir), MinHashConfig(threshold)
    )


JOBS = (
    source_mix,
    nearest_vectors,
    token_files,
    token_counts,
    personal_data,
    web_archive,
    toxicity_scores,
    benchmark_leaks,
    repeated_substrings,
    near_duplicates,
)
