"""Batch jobs that run each corpus operator over the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from panelcast.hints import ensure_min_parallelism
from panelcast.llm import exact_dedup, html_text, line_dedup, quality, simhash
from panelcast.llm.digests import Digester
from panelcast.llm.language import LanguageModel
from panelcast.llm.mixing import Mixture, word_count
from panelcast.llm.packing import Packer
from panelcast.llm.staging import stage
from panelcast.llm.toxicity import ToxicityModel
from panelcast.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    made_by="the upload of the corpus",
)
LABELS = Table(
    "labels",
    {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    made_by="the upload of the annotations",
)
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, "the crawl"
)

MIXTURE = Mixture(weights=(1, 2, 3), budget=1.0, max_repeats=3)

_VOCABULARY_FILE = "word_bpe_49k.json"
_END_OF_DOCUMENT_ID = 1


def default_packer(tokenizer_dir: str | None = None) -> Packer:
    """Build a 2,048-token packer from the vocabulary in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Packer(os.path.join(vocab_dir, _VOCABULARY_FILE), _END_OF_DOCUMENT_ID)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the id's CRC32, which other tools can reproduce. False if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(DOCUMENTS.read(spark, data_dir))


def _labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = LABELS.read(spark, data_dir).filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> tuple[quality.QualityModel, DataFrame]:
    """Train on two thirds of the labels and return the model and every document's statistics."""
    statistics = quality.statistics().alias("statistics")
    doc_stats = stage(_read_documents(spark, data_dir).select("doc_id", statistics))
    labels = _labels(spark, data_dir, "quality", _in_fold(1, 3))
    return quality.QualityModel.fit(doc_stats, labels), doc_stats


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word-trigram SimHash fingerprints are within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), 3, max_distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    pages = ensure_min_parallelism(PAGES.read(spark, data_dir))
    texts = pages.select("page_id", "url", html_text.extract_main_text().alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping one per group."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.drop_similar_lines(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels."""
    held_out = _in_fold(0, 5)
    labels = _labels(spark, data_dir, "toxic", held_out)
    _, scored = ToxicityModel.fit_and_score(_read_documents(spark, data_dir), labels)
    return _select_predictions(scored, held_out, "language")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its token ids."""
    pieces = default_packer(tokenizer_dir).pieces(DOCUMENTS.read(spark, data_dir))
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column so that a training job can verify the token ids it reads."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    groups = exact_dedup.exact_duplicate_groups(_read_documents(spark, data_dir))
    digest = col("digest").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    docs = _read_documents(spark, data_dir)
    word_counts = stage(docs.select("doc_id", "source", word_count().alias("words")))
    last_copies = MIXTURE.emit(word_counts, col("words")).filter("copy = copies")
    sampled_words = (col("size") * col("copy")).alias("taken")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a fifth of them out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = docs.withColumn(
        "found", LanguageModel.fit(docs.filter(~held_out)).predict()
    )
    language = col("found.language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), language, "found.score"
    )


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest of every document for near-duplicate detection."""
    docs = _read_documents(spark, data_dir)
    return docs.select("doc_id", Digester.fit(docs).digests("text")[0].alias("digest"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels."""
    model, doc_stats = train_quality_model(spark, data_dir)
    return _select_predictions(
        doc_stats.withColumn("score", model.score("statistics")), _in_fold(1, 3)
    )


JOBS = {
    job.__name__: job
    for job in (
        page_main_texts,
        document_languages,
        quality_scores,
        toxicity_scores,
        document_digests,
        exact_duplicate_documents,
        near_duplicate_documents,
        deduplicated_lines,
        source_mix,
        packed_pieces,
    )
}
