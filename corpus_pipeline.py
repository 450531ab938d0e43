"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Empty input produces empty output, and null or duplicate IDs get no special
handling. Texts are always processed in full, without truncation.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofmill.llm import jaccard, languages, packing, repeats, toxicity
from proofmill.llm.queries import build_document_chunks
from proofmill.llm.tables import read_table
from proofmill.operators.distribution import ensure_parallelism
from proofmill.scratch import materialize
from proofmill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a weakly supervised classifier fit on `docs` and `labels`. Null texts are kept."""
    docs = ensure_parallelism(docs)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the `lang` column."""
    docs = ensure_parallelism(docs)
    return languages.filter_identified(docs, languages.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping the smallest ID in each group."""
    return jaccard.drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans and update `n_chars`. Drop documents that lose every word; keep unmodified ones."""
    metadata = F.struct("*").dropFields("text").alias("rest")
    is_text_null = F.isnull("text").alias("absent")
    deduped_df = repeats.remove_duplicate_spans(
        ensure_parallelism(docs).select("doc_id", "text", metadata, is_text_null)
    )
    row = F.col("rest").withField("text", F.when(~F.col("absent"), F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("rest.n_chars")),
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        row.alias("row")
    )
    return filtered_df.select(
        *(filtered_df.row[name].alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs, sequence and position. Null text yields only the end token."""
    return packing.pack_chunks(build_document_chunks(ensure_parallelism(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a corpus and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(arguments)
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
