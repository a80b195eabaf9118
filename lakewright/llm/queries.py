"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import (
    compression_bands,
    language,
    mixing,
    packing,
    passages,
    pseudonyms,
    quality_votes,
    simhash,
)
from lakewright.llm.neighbours import VectorIndex
from lakewright.llm.secret_scan import NOVEL, RULES, find_secrets

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
MAX_PADDING = 0.01
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
NEIGHBOURS, QUERY_SPACING = 20, 20

PSEUDONYM_SECRET_SETTING = "spark.lakewright.pseudonym.secret"
# For sample data only: this secret is public, so anyone can reverse the pseudonyms it produces.
_SAMPLE_SECRET = "public secret for sample data"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, using a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, using a kNN model fitted on labels from the training split."""
    docs = read_table(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = quality_votes.score_quality(
        docs, quality_votes.fit_quality_model(docs, labels)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    return build_packing_layout(read_table(spark, data_dir))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the ``packed_pieces`` output for ``docs``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = _pieces(docs, tokenizer_dir)
    packed = packing.pack_chunks(
        chunks, max_padding=MAX_PADDING, digest=F.crc32
    ).withColumnRenamed("ids", "ids_crc32")
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the token id sequences described by ``build_packing_layout``, padding with ``END_ID``."""
    packed = packing.pack_chunks(_pieces(docs, tokenizer_dir), max_padding=MAX_PADDING)
    return packing.assemble_sequences(packed, pad_id=END_ID)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its whole-match rule spans, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span.kind != NOVEL)), 256
    )
    return find_secrets(read_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_spans, RULES),
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(NOVEL),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    index = VectorIndex.build(vectors)
    return index.search(
        queries, NEIGHBOURS, index.calibrate(queries, NEIGHBOURS).probes
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratios, and whether it passes the quality rules."""
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    results = compression_bands.evaluate_quality_rules(read_table(spark, data_dir))
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    sizes = mixing.measure(read_table(spark, data_dir))
    copy_counts = mixing.count_copies(
        sizes,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )
    sampled_words = (F.col("copies") * F.col("row.size")).alias("taken")
    return copy_counts.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence, and report the repeated spans."""
    return passages.remove_repeated_passages(read_table(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret from the Spark session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, _SAMPLE_SECRET).encode()
    pseudonymised = pseudonyms.pseudonymise(read_table(spark, data_dir), secret)
    return pseudonymised.withColumn("n_replaced", F.size("kinds").cast("bigint"))


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.tokenize_and_chunk(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", END_ID
    )


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout split whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
