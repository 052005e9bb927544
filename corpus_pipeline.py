"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
stages except the last return unmodified rows of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.hints import ensure_min_parallelism
from panelcast.llm import exact_dedup, jobs, simhash
from panelcast.llm.staging import ScratchDirectory, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    model, _ = jobs.train_quality_model(spark, sf_dir)
    return model.keep_good(ensure_min_parallelism(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return jobs.MIXTURE.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning the pieces with their ids and positions."""
    return jobs.with_checksums(jobs.default_packer().pieces(docs))


STAGES = [
    ("quality_filter", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    *intermediate_stages, (_, final_stage_fn) = STAGES
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    with ScratchDirectory(spark) as scratch:
        for _, stage_fn in intermediate_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))
