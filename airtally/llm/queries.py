"""Predefined queries over a corpus directory. Each takes a SparkSession and the directory path.

Queries that write files also accept an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.chat import expand_conversations
from airtally.llm.decontamination import contamination_report, find_leaks
from airtally.llm.importance import resample
from airtally.llm.jaccard.join import near_duplicate_groups
from airtally.llm.jaccard.prefixes import SimilarityConfig
from airtally.llm.language import LanguageModel
from airtally.llm.nearest import VectorIndex
from airtally.llm.packing import explode_pieces, pack_documents
from airtally.llm.secret_scan import RULES, find_secrets
from airtally.llm.tables import read_table
from airtally.llm.token_files import read_token_files, write_token_files
from airtally.llm.warc import read_warc, write_warc
from airtally.sources.folders import new_run_folder


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back the record metadata for each page."""
    output_dir = output or new_run_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-weight each document against the high-quality ones and flag those sampled."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample(documents, labels).verdicts


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return contamination_report(documents, leaks)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example and loss mask for each reply in every conversation."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    output_dir = output or new_run_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    pieces = explode_pieces(pack_documents(read_table(spark, data_dir, "documents")))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% Jaccard threshold."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(words=4, percent=85))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches."""
    rule_kinds = [rule.kind for rule in RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", find_secrets(F.col("text")).alias("secrets")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run prediction on all of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
