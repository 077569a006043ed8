"""From raw documents to training tokens: filter, deduplicate, pseudonymise, mix and encode.

    spark-submit --conf spark.primaledger.pseudonyms.secret=<key> \\
        corpus_pipeline.py <folder with documents and labels> <new output folder>

Each stage takes a SparkSession, the previous stage's output and the input folder. Its result is checkpointed
to Parquet, so losing an executor recomputes the tasks of at most one stage.

Every stage processes whole texts of any length and returns empty output for empty input. All but the last
preserve the input columns, regardless of their names.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger.llm import (
    mixing,
    pseudonyms,
    quality_classifier,
    queries,
    simhash,
    tasks,
)
from primaledger.llm.expressions import WORD_COUNT, pack_row, unpack_row
from primaledger.session import build_session
from primaledger.storage import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    tasks.configure_arrow_batch_size(spark)
    scored = quality_classifier.score(
        pack_row(docs, "text"), queries.fit_quality_model(docs, sf_dir)
    )
    return unpack_row(scored.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of SimHashes linked by Hamming distance <= 3.

    Null and blank texts form a single cluster, as do copies of the same row.
    """
    tasks.configure_arrow_batch_size(spark)
    return simhash.deduplicate(docs, shingle_words=3, radius=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars`` for changed texts. Preserves all rows and null texts."""
    pseudonymised = pseudonyms.pseudonymise(
        pack_row(docs, "text"), queries.get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("IF(size(pseudonyms) > 0, length(text), row.n_chars)")
        )
    return unpack_row(pseudonymised.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, so word counts per source match the weights 5, 2, 1, ...

    Upsampled rows are exact copies. Null counts as a source, and documents with no words are dropped.
    """
    sized_docs = staged(
        pack_row(docs, "doc_id", "source", F.expr(f"{WORD_COUNT} AS size"))
    )
    mix = mixing.mix(
        sized_docs,
        mixing.assign_cyclic_weights(sized_docs, queries.SOURCE_WEIGHTS),
        shards=queries.SHARDS,
    )
    return unpack_row(mixing.replicate_documents(mix.documents))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ``ids``, the token count, and digests of the IDs and the decoded text.

    Null text is encoded as an empty string, and duplicate rows are each encoded.
    """
    tasks.configure_arrow_batch_size(spark)
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenised corpus."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the tokenised corpus. Unlike ``run``, this requires a secret key so others can't reverse the pseudonyms."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.PSEUDONYM_KEY_CONF, None):
        parser.error(f"set {queries.PSEUDONYM_KEY_CONF} to the key for pseudonyms")
    run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
