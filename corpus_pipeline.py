"""Training corpus pipeline: quality filtering, document and substring deduplication, decontamination and tokenisation.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve the input columns. Null text is treated as empty, ids may be null or duplicated,
and empty input produces empty output. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import jobs
from sensorloom.llm.decontamination import Decontaminator
from sensorloom.llm.frames import materialise, workspace
from sensorloom.llm.near_duplicates import NearDuplicates
from sensorloom.llm.repeats import dedupe_substrings
from sensorloom.llm.tables import read_corpus_table, use_small_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return jobs.train_quality_model(spark, sf_dir).keep_good(docs, jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80 percent similarity of 5-word shingles, keeping the smallest id in each cluster."""
    use_small_batches(spark)
    return NearDuplicates().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes, and drop documents that become empty as a result.

    ``n_chars`` is recomputed, and is null when the text is null.
    """
    use_small_batches(spark)
    return dedupe_substrings(docs).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, using a threshold of 5 percent of words in shared 13-grams."""
    return Decontaminator().drop(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    use_small_batches(spark)
    tokenizer = jobs.load_tokenizer()
    return tokenizer.encode(docs.select("doc_id", "text")).select(
        "doc_id", *jobs.token_digests(tokenizer), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
