"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the previous stage's output documents, and the corpus folder.
All stages except the last preserve the input columns. See the operator that a stage calls for how
it handles nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.decontamination import drop_contaminated, find_leaks
from airtally.llm.importance import resample
from airtally.llm.jaccard.join import drop_near_duplicates
from airtally.llm.jaccard.prefixes import SimilarityConfig
from airtally.llm.packing import explode_pieces, pack_documents
from airtally.llm.secret_scan import find_secrets, redact
from airtally.llm.tables import read_table
from airtally.session import build_session
from airtally.sources.folders import exists, new_run_folder, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling, dropping any without text."""
    return resample(docs, read_table(spark, sf_dir, "labels")).kept


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest ID."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item, allowing edits to up to 25% of the item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute ``n_chars`` for changed rows. No rows are dropped."""
    text = F.col("text")
    redacted_text = redact(text, find_secrets(text))
    scanned_df = docs.select(F.struct("*").alias("row"), redacted_text.alias("text"))
    updated_row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    row = F.when(text != F.col("row.text"), updated_row).otherwise(F.col("row"))
    return scanned_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and IDs."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    Each stage's output is written as Parquet under ``output_dir``, by default a new folder under
    ``spark.checkpoint.dir``. Rerunning with the same ``output_dir`` skips completed stages.
    """
    root = output_dir or new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{root}/{stage_number}-{name}"
        if not exists(spark, stage_dir):
            write_table(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="give the same folder again to resume"
    )
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.data, arguments.output)
    pieces.selectExpr(
        "count_if(`offset` = 0) AS sequences", "sum(length) AS tokens"
    ).show()
