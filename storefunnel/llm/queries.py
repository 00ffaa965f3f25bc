"""Jobs over a folder with the tables ``documents``, ``labels`` and ``benchmark``.

Each takes a session and the folder and returns one operator's full result.
Vocabulary files are taken from the folder that ``TOKENIZER_DIR`` names on the
driver; their content travels to the executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefunnel.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sentencepiece,
    substring_dedup,
    token_files,
    toxicity,
)
from storefunnel.sources.events import table_path

# The id that ends every document in token files.
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str) -> bytes:
    """The content of a vocabulary file in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it repeats from earlier ones, and how many those were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs, count="n_deleted_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones, exactly or nearly."""
    return substring_dedup.repeated_passages(table(spark, data_dir, "documents"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark items, exactly or edited."""
    return decontamination.find_benchmark_copies(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    return quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, table(spark, data_dir, "labels")))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return sentencepiece.encode_documents(table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, data_dir, "documents")
    return language.identify_language(docs, language.fit_languages(docs))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as seekable files and describe what the files hold."""
    docs = table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, vocabulary("word_bpe_49k.json").decode(), END_ID)
    return token_files.describe_token_files(spark, files)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document; sources weigh 5, 2 and 1 in turn."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.repeating_weights(docs))


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every document, its longest run, and checksums of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    # The longest run; of equally long ones the first, then the one with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
