"""Pipeline that turns raw documents into shuffled, tokenized training data.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the ``documents`` columns. See the operators in ``rosterline.llm`` for how
nulls, duplicates, very long rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from rosterline.llm import jobs
from rosterline.llm.exact_dedup import drop_exact_duplicates
from rosterline.llm.jaccard_join import JaccardJoin
from rosterline.llm.language_id import drop_unidentified, train_tagger
from rosterline.llm.mixing import SourceMixture
from rosterline.session import build_session, materialize
from rosterline.sources.store import Store

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no corpus language accounts for half of the words."""
    _limit_arrow_batch_size(spark)
    return drop_unidentified(docs.select(_COLUMNS), train_tagger(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the lowest ID."""
    _limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs.select(_COLUMNS))


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    _limit_arrow_batch_size(spark)
    return JaccardJoin(docs.select(_COLUMNS), width=5, percent=80).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight for each shard. A document can appear up to three times."""
    return (
        SourceMixture(docs.select(_COLUMNS), jobs.source_weights(docs))
        .documents()
        .select(_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and decode it again to verify that the round trip is lossless."""
    _limit_arrow_batch_size(spark)
    return jobs.load_piece_tokenizer().tokenize(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, data_dir: str, location: str) -> str:
    """Like ``run``, but write each stage's table under ``location`` and return the final path.

    After a crash, a rerun resumes from the first incomplete stage. Changed input files get their
    own subdirectory, so a stage never resumes from another corpus's tables.
    """
    store = Store(spark, f"{location}/{_input_fingerprint(spark, data_dir)}")
    docs = jobs.read_documents(spark, data_dir)
    for name, stage in STAGES:
        if not store[name].exists():
            store[name].replace(stage(spark, docs, data_dir))
        docs = store[name].read()
    return (store.folder(name) / store[name].parts()[0]).path


def main() -> None:
    """Turn a folder's documents into training data, and print where that lies."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--store", required=True, help="where the stages' tables are kept"
    )
    options = parser.parse_args()
    print(publish(build_session("corpus pipeline"), options.data, options.store))


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a hash of the input files' paths, sizes and modification times."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = docs.select(xxhash64(*metadata_columns).alias("file")).distinct()
    return f"{(file_hashes.agg(bit_xor('file')).first()[0] or 0) % 2**64:016x}"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 6 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and Spark's default is ten times larger.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "6m")


if __name__ == "__main__":
    main()
