"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the full output of the previous stage, and the data directory.
Every stage except the last preserves its input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripwise.llm.decontamination import drop_contaminated
from tripwise.llm.jobs import N_SHARDS, SOURCE_WEIGHTS
from tripwise.llm.mixing import round_robin_weights, plan_mix
from tripwise.llm.quality import apply_quality_rules, learn_quality_rules
from tripwise.llm.sharding import assign_shards
from tripwise.llm.simhash import drop_near_duplicates
from tripwise.sources.storage import materialize_and_clean_up
from tripwise.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and those learned from ``labels``. Null and empty texts are dropped."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Duplicate rows share a cluster, as do texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Keep all others, including null texts and duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, meets its target share. Drop texts with no words."""
    return plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), n_shards=N_SHARDS
    ).whole_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a unique (``shard``, ``slot``) pair, overwriting any existing columns with those names."""
    sharded_doc = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        assign_shards(docs, N_SHARDS)
        .select(sharded_doc.alias("document"))
        .select("document.*")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is stored as Parquet until the next stage completes."""

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
