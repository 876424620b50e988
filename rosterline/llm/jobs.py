"""Jobs that run each operator with production settings on a folder's ``documents`` or ``pages``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    equal_null,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from rosterline.llm import warc
from rosterline.llm.exact_dedup import duplicate_groups
from rosterline.llm.jaccard_join import JaccardJoin
from rosterline.llm.language_id import identify_languages, train_tagger
from rosterline.llm.line_dedup import drop_common_lines
from rosterline.llm.mixing import SourceMixture
from rosterline.llm.quality import fit_profiles, evaluate_quality
from rosterline.llm.substring_dedup import remove_duplicate_substrings
from rosterline.llm.unigram import UnigramTokenizer, load_tokenizer
from rosterline.llm.url_filter import ALLOW, BLOCK, UrlPolicy, UrlRule, apply_url_policy
from rosterline.operators.ranking import number_rows
from rosterline.session import create_scratch_folder
from rosterline.sources.tables import read_repartitioned

URL_POLICY = UrlPolicy(
    rules=(
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
        UrlRule(BLOCK, "net", "/es/"),
        UrlRule(BLOCK, "net", "/fr/"),
    ),
    # Keywords that indicate gambling, pharma, adult, advertising and spam hosts.
    blocked_terms=("casino", "bets", "poker", "pills", "adult", "porn", "ads", "spam"),
)

_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_repartitioned(spark, f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources in code-point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "place")
    return numbered.select("source", ((col("place") - 1) % 3 + 1).alias("weight"))


def load_piece_tokenizer(tokenizer_dir: str | None = None) -> UnigramTokenizer:
    """Load the 32,000-piece tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _MODEL_FILE)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on repetition and distance from the corpus's language profiles."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_profiles(docs))


def piece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and report in ``round_trip`` whether it decodes losslessly."""
    return load_piece_tokenizer(tokenizer_dir).tokenize(read_documents(spark, data_dir))


def page_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return record metadata."""
    output_dir = archive_dir or create_scratch_folder(spark)
    warc.write_archive(
        warc.ArchiveContents.of_pages(read_pages(spark, data_dir)), output_dir
    )
    return warc.read_archive(spark, output_dir).select(
        warc.header_field("warc_header", "Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.header_field("warc_header", "WARC-Type").alias("record_type"),
        warc.header_field("warc_header", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
        length("record").cast("long").alias("record_bytes"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole corpus by ``source_weights`` and report how each document was sampled."""
    docs = read_documents(spark, data_dir)
    return SourceMixture(docs, source_weights(docs)).report()


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and hash each document's remaining text."""
    cleaned = drop_common_lines(read_documents(spark, data_dir), min_documents=10)
    return cleaned.withColumn("kept_sha256", sha2("kept_text", 256)).drop("kept_text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return JaccardJoin(docs, width=3, percent=90).groups()


def url_verdicts(
    spark: SparkSession, data_dir: str, links: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by ``URL_POLICY``. Host ``links`` default to those in the pages."""
    return apply_url_policy(read_pages(spark, data_dir), URL_POLICY, links)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of twenty-word passages and hash the remaining text."""
    cleaned = remove_duplicate_substrings(read_documents(spark, data_dir), width=20)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    num_spans = size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, num_spans)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    return duplicate_groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of them ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 4
    held_out = equal_null(fold, lit(2))
    predictions = identify_languages(docs, train_tagger(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "kept", "spans"
    )
