"""From raw documents to packed training sequences, in five stages.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared
directory and read back, so losing an executor recomputes at most part of one stage. All stages but
the last preserve the documents schema. See the operators in ``loantrail.llm`` for the handling of
null text, null or duplicate ids and extra columns; empty input produces empty output.

To run it as a job: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loantrail.llm.compression_bands import drop_low_quality
from loantrail.llm.decontamination import drop_contaminated
from loantrail.llm.line_dedup import drop_repeated_lines
from loantrail.llm.packing import pack_sequences
from loantrail.llm.queries import (
    default_tokenizer_file,
    explode_pieces,
    read_benchmark,
    read_documents,
)
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.llm.simhash import drop_near_duplicates
from loantrail.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate lines and documents made up of them; recompute ``n_chars`` if present."""
    deduped_df = drop_repeated_lines(docs, max_word_edits=1)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents; return one row per piece with its ids and sequence position."""
    return explode_pieces(pack_sequences(docs, default_tokenizer_file()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with ScratchDirectory(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
