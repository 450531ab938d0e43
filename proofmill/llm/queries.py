"""Queries that run each operator with production parameters on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofmill.llm import (
    approximate_search,
    bpe,
    exact_search,
    extraction,
    jaccard,
    language_model,
    languages,
    packing,
    repeats,
    toxicity,
)
from proofmill.llm.tables import read_table
from proofmill.llm.vectors import filter_valid_vectors
from proofmill.llm.vocabulary import get_tokenizer_path
from proofmill.llm.word_tokenizer import WordTokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, splitting by the CRC-32 of `doc_id`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_document_chunks(docs_df: DataFrame) -> DataFrame:
    """Encode documents with the production tokenizer into chunks that fit a sequence, each with a checksum."""
    chunks_df = packing.chunk_documents(
        docs_df, WordTokenizer(get_tokenizer_path(WORD_TOKENIZER)), END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to sequences of at most 4,096 tokens. Token ids are unused, so drop them before the shuffle."""
    return packing.pack_chunks(
        build_document_chunks(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product for every 50th vector, after quantising to integers."""
    quantised = F.transform("embedding", lambda x: F.floor(256 * x))
    vectors_df = filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "double"
    ).withColumn("embedding", quantised)
    return exact_search.top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def attention_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a self-attention model and a word model, holding out a seventh."""
    tokenizer = bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))
    scores_df = language_model.score_texts(
        read_table(spark, data_dir, "documents"), tokenizer, ~held_out(7, 2)
    )
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scores_df.select("doc_id", "held_out", *baseline_cols, "score", "n_subwords")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and return each document's word counts and a hash of its remaining words."""
    deduped_df = repeats.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(3, 1)
    )
    model = languages.fit_languages(docs_df.filter("NOT held_out"))
    return languages.identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(5, 0)
    )
    model = toxicity.fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages_df = read_table(spark, data_dir, "pages")
    model = extraction.fit_extractor(extraction.pseudo_label_pages(pages_df))
    return extraction.extract_main_text(pages_df, model).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return approximate_search.search(
        approximate_search.build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        k=20,
    )
