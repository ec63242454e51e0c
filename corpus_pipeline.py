"""A five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.decontamination import find_benchmark_passages
from reelmine.llm.jaccard_join import drop_near_duplicates
from reelmine.llm.language_id import fit_language_model, identify_languages
from reelmine.llm.packing import pack_documents
from reelmine.llm.queries import read_table
from reelmine.llm.secret_scan import mask_secrets
from reelmine.llm.text import has_letter
from reelmine.session import build_session
from reelmine.sources.scratch import Checkpoints

MIN_LANGUAGE_SCORE = 0.5


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a language in ``lang``.

    The model is trained on the labelled documents and classifies every document by its text. Without any labels
    there are no languages to match, so all documents that contain a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    return (
        identify_languages(_nest_row(docs), model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Rows with no words or no id are excluded from deduplication and always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    flagged_df = find_benchmark_passages(
        _nest_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    masked_df = mask_secrets(_nest_row(docs))
    return masked_df.select(
        F.when(F.size("secrets") > 0, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. Null or empty text yields only EOS."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    checkpoints = Checkpoints(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
