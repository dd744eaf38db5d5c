"""Queries that run each corpus operator on a data directory with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    nvl,
    size,
    sort_array,
)

from tillwind.llm import mixing
from tillwind.llm.embedding_dedup import find_embedding_duplicates
from tillwind.llm.jaccard import jaccard_join
from tillwind.llm.language import fit_language
from tillwind.llm.licence_templates import BASE_PHRASES, NOTICES
from tillwind.llm.licences import index_licences
from tillwind.llm.neighbours import nearest_neighbours
from tillwind.llm.packing import pack_pieces
from tillwind.llm.quality import fit_quality
from tillwind.llm.staging import materialize
from tillwind.llm.token_shards import build_packed_sequences, write_sequences
from tillwind.llm.tokens import Encoder, tokenize_into_pieces, tokenizer_path
from tillwind.llm.toxicity import fit_toxicity
from tillwind.llm.training import in_fold
from tillwind.operators.sizing import repartition_if_small
from tillwind.sources.catalog import table_path
from tillwind.sources.workspace import create_work_folder

# (number of folds, fold held out from training) for each classifier.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (3, 1)

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _verdicts(
    scored_df: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its holdout flag."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = fit_quality(
        docs.where(~held_out), read_corpus_table(spark, data_dir, "labels")
    )
    return _verdicts(model.score(docs), held_out, MIN_QUALITY)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its flagged sentences."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _verdicts(model.score(docs), held_out, MIN_TOXICITY, "sentences")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its calibrated probability."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = fit_language(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best match score and base phrase positions."""
    docs = _documents(spark, data_dir)
    scanned_df = index_licences(docs, BASE_PHRASES + NOTICES).scan(docs)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        nvl(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(_documents(spark, data_dir), percent=80, width=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 1.5x the corpus, capped at two epochs."""
    doc_sizes = mixing.measure(_documents(spark, data_dir)).select(
        "doc_id", "source", "size", "draw"
    )
    staged_sizes = materialize(doc_sizes)
    weighting = mixing.round_robin_weights(SOURCE_WEIGHTS)
    plan = mixing.plan_mix(staged_sizes, weighting, MIX_BUDGET, MAX_EPOCHS)
    return mixing.with_copy_counts(staged_sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def get_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, Encoder(tokenizer_path(TOKENIZER), END_ID), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit packing of the corpus into 1,024-token sequences, one row per piece."""
    return get_packing_layout(_documents(spark, data_dir))


def token_matrices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as packed token matrices to new directory ``target`` and read them back."""
    encoder = Encoder(tokenizer_path(TOKENIZER), END_ID)
    sequences = build_packed_sequences(
        _documents(spark, data_dir), encoder, SEQUENCE_LENGTH
    )
    return write_sequences(
        sequences, target or f"{create_work_folder(spark)}/sequences"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, col("vec_id") % 20 == 0, k=20)
