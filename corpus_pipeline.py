"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the output of the previous stage, and the data directory containing
the labels and the benchmark. All but the last return the columns of the documents table, and
handle nulls, empty texts and duplicate rows as documented by their operator in ``kilowatch.llm``.
Any other column is dropped.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath
from kilowatch.llm.decontamination import drop_contaminated
from kilowatch.llm.line_dedup import drop_common_lines
from kilowatch.llm.mixing import mix_documents
from kilowatch.llm.near_duplicates import drop_near_duplicates
from kilowatch.llm.queries import TRAINING_MIXTURE, train_quality_classifier
from kilowatch.llm.tables import BENCHMARK, DOCUMENTS
from kilowatch.session import build_session
from kilowatch.sinks.batch_folder import drafting
from kilowatch.workspace import create_scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_ORIGIN_FILE = "_origin"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels."""
    return train_quality_classifier(spark, docs, sf_dir).keep_good(
        docs.select(*COLUMNS)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents. Rows whose text becomes empty are kept."""
    cleaned_df = drop_common_lines(docs.select(*COLUMNS))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Blank texts form a single group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, with one row per ``copy``. Texts without words are excluded."""
    return mix_documents(docs.select(*COLUMNS), TRAINING_MIXTURE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Build the training mix for a data directory, checkpointing each stage to Parquet.

    Each stage is committed atomically under its name in ``output`` (a scratch directory by
    default). A rerun with the same ``output`` resumes after the last stage present, so earlier
    stages can be expired. An ``output`` initialized for another data directory is rejected.
    """
    output = output or f"{create_scratch_folder(spark, 'pipeline')}/stages"
    _claim_output_dir(spark, output, sf_dir)
    docs = DOCUMENTS.read_spread(spark, sf_dir)
    pending_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, 1):
        if HadoopPath(spark, f"{output}/{name}").exists():
            docs = spark.read.parquet(f"{output}/{name}")
            pending_stages = STAGES[stage_number:]
    for name, stage in pending_stages:
        with drafting(spark, f"{output}/{name}") as staging_dir:
            stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _claim_output_dir(spark: SparkSession, output: str, sf_dir: str) -> None:
    """Create the output directory with a source marker file, or validate the existing marker."""
    source_uri = HadoopPath(spark, sf_dir).uri().encode()
    if not HadoopPath(spark, output).exists():
        with drafting(spark, output) as staging_dir:
            HadoopPath(spark, f"{staging_dir}/{_ORIGIN_FILE}").write_bytes(source_uri)
    marker_file = HadoopPath(spark, f"{output}/{_ORIGIN_FILE}")
    if not marker_file.exists() or marker_file.read_bytes() != source_uri:
        raise FileExistsError(
            f"{output} was not begun for {sf_dir}; choose a new folder"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line. Spark settings come from ``spark-submit``."""
    parser = ArgumentParser(description="From raw documents to a training mix.")
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder, or that of a run to resume"
    )
    args = parser.parse_args(argv)
    mix_df = run(build_session("corpus-pipeline"), args.data, args.output)
    print(f"{mix_df.count()} rows in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
