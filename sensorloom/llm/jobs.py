"""Ready-to-run jobs. Each applies one operator to a whole table and returns row-level results."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.sql import named
from sensorloom.llm.byte_bpe import ByteBpe
from sensorloom.llm.decontamination import Decontaminator
from sensorloom.llm.frames import total_span_length, to_utf8_bytes
from sensorloom.llm.html_extraction import extract_main_text
from sensorloom.llm.license_templates import TEMPLATES
from sensorloom.llm.licenses import scan_licenses
from sensorloom.llm.near_duplicates import NearDuplicates
from sensorloom.llm.quality import QualityModel, fit_quality_model
from sensorloom.llm.repeats import remove_repeats
from sensorloom.llm.sharding import assign_shards
from sensorloom.llm.tables import read_corpus_table
from sensorloom.llm.url_filter import (
    BLOCKLIST_RULES,
    apply_url_rules,
    create_rule_table,
    site_rule,
)
from sensorloom.llm.vector_search import InnerProductSearch
from sensorloom.llm.vocabulary import Vocabulary

SITE_RULES = (
    site_rule("block", "net"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)
BASE_LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
N_SHARDS = 24
QUERY_EVERY = 20
MIN_QUALITY = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out 20% for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {_HOLDOUT_CONDITION}"
    )
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe(
        Vocabulary.from_rank_file(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
        )
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.8 on 4-word shingles, and flag the first of each group."""
    return NearDuplicates(shingle_words=4).label(
        read_corpus_table(spark, data_dir, "documents")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to the blocklist patterns."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, create_rule_table(spark, SITE_RULES + BLOCKLIST_RULES)
    )
    is_site_rule = F.col("pattern").isin([rule.pattern for rule in SITE_RULES])
    rule = F.when(is_site_rule, F.ltrim("pattern", F.lit("|")))
    return verdicts.select(
        "page_id", "host", "path", rule.alias("rule"), "verdict", "pattern"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site's template boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", *named(n_chars="bigint(char_length(text))")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = (F.length(to_utf8_bytes("text")) + 8).cast("bigint")
    checksum = F.crc32(to_utf8_bytes("text"))
    metadata = docs.select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(
        metadata,
        ["lang", "source", "size"],
        N_SHARDS,
        tie_breakers=["text_crc32", "doc_id"],
    )
    law_col, grown_shard_col = named(law="'rows'", grown_shard="CAST(NULL AS int)")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "curve_index",
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = Decontaminator().mark(docs.select("doc_id", "text"), benchmark)
    item_cols = named(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
    )
    return flagged.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of its first and last base phrase matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs, BASE_LICENSE_PHRASES + TEMPLATES)
    scanned = scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match.template < len(BASE_LICENSE_PHRASES)),
    )
    summary_cols = named(
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(sort_array(array_distinct(matches.label)), ',')",
    )
    return scanned.select("doc_id", "n_words", *summary_cols, "score")


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = InnerProductSearch(k=20).search(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return per-document removal counts and a hash of the remainder."""
    deduped = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = total_span_length(F.col("removed_spans"))
    return deduped.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        *named(
            n_spans="bigint(size(removed_spans))", kept_sha256="sha2(kept_bytes, 256)"
        ),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out labels are excluded from training."""
    scored = train_quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    held_out, predicted = named(
        held_out=_HOLDOUT_CONDITION, predicted=f"int(score >= {MIN_QUALITY}D)"
    )
    return scored.select("doc_id", held_out, "score", predicted)


def _hash_token_ids(ids_column: str) -> Column:
    @F.arrow_udf("string")
    def sha256_udf(id_lists: pa.Array) -> pa.Array:
        uint32_arrays = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in uint32_arrays], pa.string()
        )

    return sha256_udf(ids_column)


def tokenise_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the ids and decoded bytes."""
    tokenizer = load_tokenizer(tokenizer_dir)
    encoded = tokenizer.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encoded.select("doc_id", *token_digests(tokenizer))


def token_digests(tokenizer: ByteBpe) -> list[Column]:
    """Return columns for ``n_tokens`` and the SHA-256 of the ids (little-endian uint32) and of the decoded bytes."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    ]


JOBS = (
    group_near_duplicates,
    filter_urls,
    extract_articles,
    shard_documents,
    find_contamination,
    label_licenses,
    find_nearest_vectors,
    cut_repeated_passages,
    score_quality,
    tokenise_documents,
)
