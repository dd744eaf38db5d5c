"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns. The first stage also configures the session for long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillwind.llm import mixing, queries
from tillwind.llm.jaccard import drop_near_duplicates
from tillwind.llm.language import fit_language
from tillwind.llm.quality import fit_quality
from tillwind.llm.staging import materialize, use_small_buffers
from tillwind.llm.training import in_fold
from tillwind.operators.sizing import repartition_if_small

# Keep a document if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def _prepare_for_scoring(docs: DataFrame) -> DataFrame:
    """Select the text and nest the row in a struct so scoring cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("row"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no identifiable language."""
    use_small_buffers(spark)
    docs = repartition_if_small(docs)
    model = fit_language(docs.where(~in_fold(*queries.LANGUAGE_HOLDOUT)))
    identified = model.identify(_prepare_for_scoring(docs))
    return identified.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold."""
    docs = repartition_if_small(docs)
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    model = fit_quality(docs.where(~in_fold(*queries.QUALITY_HOLDOUT)), labels)
    scored = model.score(_prepare_for_scoring(docs))
    return scored.where(col("score") >= queries.MIN_QUALITY).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(repartition_if_small(docs), percent=80, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    weighting = mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weighting, queries.MIX_BUDGET, queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including upsampled copies, to a training sequence."""
    return queries.get_packing_layout(repartition_if_small(docs))


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
