"""Predefined corpus queries. Each takes a SparkSession and a folder containing ``documents`` and ``labels``."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger.errors import InputError
from primaledger.llm import (
    character_chains,
    language_id,
    mixing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    tasks,
    token_files,
)
from primaledger.llm.bpe import BytePairCodec
from primaledger.llm.expressions import TEXT, WORD_COUNT
from primaledger.storage import create_scratch_folder, staged

log = logging.getLogger(__name__)

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
# Storage overhead per record in bytes, excluding the text.
RECORD_OVERHEAD = 16
# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_CONF = "spark.primaledger.pseudonyms.secret"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and read the corpus."""
    tasks.configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. If unset, warn and fall back to an insecure key for trial runs."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or "trial key"


def fit_quality_model(docs: DataFrame, folder: str) -> quality_classifier.QualityModel:
    """Train the quality classifier on ``docs`` with the labels in ``folder``, excluding the holdout split."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.fit(
        docs, labels.filter(~held_out()).selectExpr("doc_id", "quality AS label")
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's multilingual BPE token ``ids``, token count, and digests of the ids and decoded bytes."""
    codec = BytePairCodec(
        docs.sparkSession,
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir),
    )
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(array_join(CAST(trip.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.ids",
    )


def token_stream_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Simple-8b token files, and read back each document's offset, token count and checksum."""
    path = create_scratch_folder(spark)
    token_files.write(
        documents(spark, folder),
        path,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    stored_tokens = token_files.read(spark, path, as_bytes=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality measures, whether it is too short or repetitive, and the rule cascade result."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fails_base_rules = " OR ".join(
        rule.condition(measures)
        for rule in (quality_rules.TOO_SHORT, quality_rules.REPEATED_PHRASES)
    )
    evaluated = quality_rules.apply_quality_rules(
        documents(spark, folder), report=measures
    )
    return evaluated.selectExpr(
        "doc_id", *measures, f"{fails_base_rules} AS base_failed", "kept", "rejected_by"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balancing bytes and co-locating duplicate texts.

    ``law`` names the balancing metric. Adding a shard requires a full reassignment, so ``grown_shard`` is null.
    """
    size = f"octet_length({TEXT}) + {RECORD_OVERHEAD}L AS size"
    checksum = f"crc32(binary({TEXT})) AS text_crc32"
    records = staged(
        documents(spark, folder).selectExpr(
            "doc_id", size, checksum, f"xxhash64({TEXT}) AS text_hash"
        )
    )
    records = records.withColumn(
        "content", F.struct("size", "text_crc32", "text_hash")
    ).drop("text_hash")
    assignments = sharding.assign(
        records.drop("content"), sharding.build_edges_by_key(records, "content"), SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with cyclic source weights 5, 2, 1."""
    sizes = staged(
        documents(spark, folder).selectExpr("doc_id", "source", f"{WORD_COUNT} AS size")
    )
    mix = mixing.mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), shards=SHARDS
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being good, and its predicted label at a 0.7 threshold."""
    docs = documents(spark, folder)
    scored = quality_classifier.score(docs, fit_quality_model(docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII and secrets pseudonymised, and the count and kinds of replaced values."""
    return pseudonyms.pseudonymise(
        documents(spark, folder), get_pseudonym_key(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pseudonyms)) AS n_replaced",
        "array_join(array_sort(array_distinct(pseudonyms.kind)), ',') AS kinds",
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return encode_and_decode(documents(spark, folder), tokenizer_dir).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's dominant language, that language's share of words, and the language switch count."""
    docs = documents(spark, folder)
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out()))
    )
    n_switches = F.expr("greatest(size(spans) - 1, 0) AS n_switches")
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", n_switches
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles, and the first document in its near-duplicate cluster.

    Clusters are the connected components of document pairs within a Hamming distance of 3.
    """
    return simhash.find_near_duplicates(documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the rule spans, and all rule and Markov model spans."""
    docs = documents(spark, folder)
    scanned = secret_scan.scan(
        docs, character_chains.fit(character_chains.generate_labelled_samples(docs))
    )
    *rule_counts, random_count = (
        F.expr(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in (
            *(rule.kind for rule in secret_scan.RULES),
            secret_scan.RANDOM_KIND,
        )
    )
    rule_spans = secret_scan.format_spans(
        F.filter("secrets", lambda span: span.kind != secret_scan.RANDOM_KIND)
    )
    all_spans = secret_scan.format_spans("secrets").alias("spans")
    return scanned.select(
        "doc_id",
        *rule_counts,
        F.sha2(rule_spans, 256).alias("base_sha256"),
        all_spans,
        random_count,
    )
