"""The text operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, exact_dedup, language_id, language_model, mixing, near_dedup, personal_data, quality, url_filter
from ledgerflow.llm.common import read_table


def quality_scores_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels is held out."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.quality_scores(read_table(spark, base_dir, "documents"), labels)


def mixing_plan_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mixed corpus takes from every document."""
    return mixing.mixing_plan(read_table(spark, base_dir, "documents"))


def predicted_languages_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out."""
    return language_id.predicted_languages(read_table(spark, base_dir, "documents"))


def url_verdicts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL and the rule behind it."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), url_filter.rules_table(spark))


def exact_groups_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and who stays."""
    return exact_dedup.exact_groups(read_table(spark, base_dir, "documents"))


def near_duplicate_classes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, base_dir, "documents"))


def benchmark_leaks_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item."""
    leaks = decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "start", "words")


def personal_data_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, base_dir, "documents"))


def text_likelihoods_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log-probability of every document under the language model."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"))
