"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it kept and writes its result as Parquet in the
shared folder; the last one packs their tokens into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import decontamination, exact_dedup, language, near_dedup, packing
from sluice.llm.staging import staged
from sluice.sources.tables import read_table

STAGES = [
    ("language", language.stage),
    ("exact_dedup", exact_dedup.stage),
    ("near_dedup", near_dedup.stage),
    ("decontamination", decontamination.stage),
    ("packing", packing.stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
