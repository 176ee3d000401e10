"""Corpus jobs. Each applies one operator with production settings to the full tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from marketlake.llm import classifier, mixing, token_files
from marketlake.llm.decontamination import build_contamination_report
from marketlake.llm.jaccard_join import JaccardJoin, find_similarity_components
from marketlake.llm.licenses import with_licenses
from marketlake.llm.minhash import MinHash
from marketlake.llm.near_duplicates import find_near_duplicate_groups
from marketlake.llm.perplexity import apply_quality_rules
from marketlake.llm.tables import read_table
from marketlake.llm.token_counts import read_pieces, with_token_counts
from marketlake.llm.tokenizing import get_tokenizer_path
from marketlake.sources import files

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and keep the documents that pass the base rules and their language's perplexity bands."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels outside the holdout set and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = classifier.fit_classifier(documents, read_table(spark, data_dir, "labels"))
    held_out = classifier.is_held_out(col("doc_id")).alias("held_out")
    return classifier.with_quality_scores(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity on five-word shingles, keeping the first document per group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components using an exact 85% Jaccard similarity join on four-word shingles."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"),
        JaccardJoin(percent=85, shingle_words=4),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark passage, with the best-matching item and the number of matches."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which license text, if any, each document contains."""
    scanned = with_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "coverage", "license_matches")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the pieces and scores of `COUNTING_VOCABULARY` as a unigram model."""
    pieces = read_pieces(get_tokenizer_path(COUNTING_VOCABULARY))
    return with_token_counts(read_table(spark, data_dir, "documents"), pieces).select(
        "doc_id", "n_tokens"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words and pieces that the training mix samples from each document."""
    selection = plan_training_mix(read_table(spark, data_dir, "documents")).selection()
    return selection.withColumn("n_pieces", size("pieces")).drop("pieces")


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read them back and return each document's position and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def plan_training_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return mixing.plan_mix(
        documents, SOURCE_WEIGHTS, total_share=MIX_SHARE, max_epochs=2
    )


def export_tokens(
    documents: DataFrame, output_dir: str | None = None, order_by: str | None = None
) -> DataFrame:
    """Write token files to a new `output_dir`, or to scratch space as a dry run, and return their checksums."""
    spark = documents.sparkSession
    path = output_dir or files.new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, path, get_tokenizer_path(TRAINING_TOKENIZER), order_by=order_by
    )
    return token_files.compute_checksums(token_files.read_token_files(spark, path))
