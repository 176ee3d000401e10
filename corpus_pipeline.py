"""Turn raw documents into token files: filter by quality, deduplicate, decontaminate, mix and tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` contains the tables `documents`, `labels` and `benchmark`. All
but the last return rows of `docs` with their columns unchanged, including any extra columns, and all accept empty
input. Each stage processes a long text in one piece, using up to about ten times its size in memory. See the
operators in `marketlake.llm` for details on null and duplicate handling.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py TABLES_DIR NEW_OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlake.execution import materialize
from marketlake.llm import classifier, decontamination, jobs, mixing, near_duplicates
from marketlake.llm.tables import read_table
from marketlake.session import build_session

OUTPUT_DIR = "spark.marketlake.corpus.outputDir"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the rows it rejects.

    All rows are kept if there are no labels. Null text is scored as empty, and duplicate rows get the same prediction.
    """
    return classifier.drop_low_quality(
        docs, classifier.fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster sharing 80% of its five-word shingles. Texts with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero, one or two times to match the training mix. Texts with no words are dropped."""
    return jobs.plan_training_mix(docs).resample(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to the directory configured by `OUTPUT_DIR` and return its location and checksum.

    Rows are written in the mix's seeded order, with sources interleaved. Null text is encoded as just the end token.
    Every copy of a duplicate row is written, one epoch of its source apart.
    """
    return jobs.export_tokens(
        mixing.with_progress(docs),
        spark.conf.get(OUTPUT_DIR, None),
        order_by="progress",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    written = run(
        build_session(settings={OUTPUT_DIR: arguments.output_dir}), arguments.tables_dir
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
