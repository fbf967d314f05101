"""Predefined queries that take ``(spark, folder)`` and run a corpus operator on a full table.

The queries flatten the operators' spans, lists and token ids into scalar columns and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import language, packing, quality, token_files, vector_search
from riskframe.llm.decontamination import find_contamination
from riskframe.llm.licenses import scan_licenses
from riskframe.llm.mentions import BASE_RECOGNIZERS, CANDIDATE
from riskframe.llm.near_duplicates import find_near_duplicate_groups
from riskframe.llm.personal_data import find_personal_data
from riskframe.llm.tokenizing import load_encoder
from riskframe.llm.url_filter import UrlRule, filter_urls
from riskframe.sources.scratch import new_scratch_dir
from riskframe.sources.tables import materialize_to_parquet

QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quality rules on the labels, holding out a quarter, and score every document."""
    statistics = materialize_to_parquet(
        quality.compute_statistics(read(spark, folder, "documents")), "text-statistics"
    )
    labels = read(spark, folder, "labels").selectExpr("doc_id", "quality AS label")
    model = quality.fit_rules(
        statistics.join(labels, "doc_id").where(f"NOT {QUALITY_HELD_OUT}")
    )
    return statistics.withColumn("score", model.score()).selectExpr(
        "doc_id",
        f"{QUALITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the language labels, holding out a third, and predict every document's language."""
    docs = read(spark, folder, "documents")
    models = language.fit_languages(docs.where(f"NOT {LANGUAGE_HELD_OUT}"))
    return language.identify_languages(docs, models).selectExpr(
        "doc_id",
        f"{LANGUAGE_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, with its notices formatted as ``license:start:end``."""
    return scan_licenses(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(licenses, ',') AS licenses",
        f"{_format_spans('notices', 'license')} AS notices",
        "array_min(notices.containment) AS least_containment",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each row whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.where("vec_id % 20 = 0"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        read(spark, folder, "documents"), shingle_words=2, percent=80
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's personal data as ``kind:start:end``, with counts and a digest."""
    count_template = "bigint(size(filter(spans, span -> span.kind = '{0}'))) AS n_{0}"
    base_spans = f"filter(spans, span -> span.kind != '{CANDIDATE}')"
    return find_personal_data(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        *[count_template.format(recognizer.name) for recognizer in BASE_RECOGNIZERS],
        f"sha2({_format_spans(base_spans, 'kind')}, 256) AS base_sha256",
        f"{_format_spans('spans', 'kind')} AS spans",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return build_packing_plan(read(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to sequence positions, replacing their token ids with a checksum."""
    chunks = token_chunks(docs)
    checksummed = chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return packing.pack_chunks(checksummed, SEQUENCE_TOKENS)


def token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that fit in one sequence."""
    return packing.chunk_documents(
        docs, load_encoder("word_bpe_49k.json", end_id=0), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using four rules and a model trained on the pages they match."""
    return filter_urls(read(spark, folder, "pages"), URL_RULES)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    encoder = load_encoder("byte_bpe_50k.json", end_id=2)
    token_files.write_tokens(read(spark, folder, "documents"), encoder, output_dir)
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with benchmark items using word 10-grams."""
    overlap = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _format_spans(spans_expr: str, label_field: str) -> str:
    return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.{label_field}, s.start, s.end)), ',')"
