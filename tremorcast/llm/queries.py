"""Predefined `(spark, folder)` entry points for the corpus operators.

Queries that can be expressed in SQL are followed by their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.llm import mixing, packing, quality, token_files
from tremorcast.llm.exact_dedup import find_exact_duplicates
from tremorcast.llm.graph_search import search
from tremorcast.llm.license_templates import RIGHTS_RESERVED
from tremorcast.llm.licenses import scan_licenses
from tremorcast.llm.lm_scoring import cross_entropy_difference
from tremorcast.llm.nn_descent import build_graph
from tremorcast.llm.pii import pseudonymise
from tremorcast.llm.simhash import find_near_duplicates
from tremorcast.sources.dataset import read_table
from tremorcast.sources.scratch import fresh_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def standard_packing(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.split_documents(documents, TOKENIZER, SEQUENCE_TOKENS, end_id=0)
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_best_fit(checksums, SEQUENCE_TOKENS)


def standard_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return quality.train(
        read_table(spark, folder, "documents"),
        train_labels.select("doc_id", F.col("quality").alias("label")),
    )


def _join_distinct_names(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def standard_mix(documents: DataFrame) -> DataFrame:
    """Compute copies per document for 150% of the corpus, with round-robin source weights 3:1:2."""
    doc_sizes = mixing.compute_document_sizes(documents)
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.mix(
        doc_sizes, mixing.with_targets(sources, MIX_SHARE, MAX_COPIES), MAX_COPIES
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document adds to the training mix, including repeats."""
    return standard_mix(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equals AS (PARTITION BY content)
"""


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it.

    Many licence texts start with "All rights reserved", so it is the best match only when no other
    licence is found.
    """
    findings = F.col("licenses")
    grants = F.filter(findings, lambda finding: finding["license"] != RIGHTS_RESERVED)
    best_match = F.coalesce(F.get(grants, 0), F.get(findings, 0))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        _join_distinct_names(findings["license"]).alias("licenses"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences by best-fit bin packing; one row per piece."""
    return standard_packing(read_table(spark, folder, "documents"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third's labels."""
    score = standard_quality_model(spark, folder).score()
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as encoded token ids, then read it back with a checksum per document."""
    documents = read_table(spark, folder, "documents")
    output_folder = fresh_folder(spark)
    token_files.write_token_files(documents, output_folder, TOKENIZER, end_id=2)
    decoded = token_files.read_documents(spark, output_folder)
    return decoded.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    queries = queries.select(F.col("vec_id").alias("query_id"), "embedding")
    return search(build_graph(embeddings, max_results=20), queries, k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference; lower is closer to those labelled good."""
    positive_labels = read_table(spark, folder, "labels").filter(F.col("quality") == 1)
    return cross_entropy_difference(
        read_table(spark, folder, "documents"), positive_labels
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each text with surrogates and report the number and kinds of replacements."""
    return pseudonymise(read_table(spark, folder, "documents")).select(
        "doc_id",
        "text",
        F.size("spans").alias("n_replaced"),
        _join_distinct_names(F.col("spans.kind")).alias("kinds"),
    )
