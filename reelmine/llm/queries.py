"""Predefined report queries that run the corpus operators on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic), each stored as ``NAME.parquet``. Texts and lists
are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm import warc
from reelmine.llm.bloom import bloom_semi_join
from reelmine.llm.decontamination import find_benchmark_passages
from reelmine.llm.jaccard_join import jaccard_join
from reelmine.llm.language_id import fit_language_model, identify_languages
from reelmine.llm.manifest import proof_digest, write_manifest
from reelmine.llm.mixing import mix_sources
from reelmine.llm.packing import pack_documents
from reelmine.llm.quality import fit_log_ratios, judge_quality
from reelmine.llm.secret_scan import BASE_RULES, find_secrets
from reelmine.llm.substring_dedup import remove_repeated_passages
from reelmine.llm.text import normalize_whitespace
from reelmine.llm.token_counts import count_tokens
from reelmine.llm.url_filter import UrlRule, classify_urls
from reelmine.operators.ranking import with_running_totals
from reelmine.sources.scratch import materialize, new_scratch_location

TOKEN_LIMIT = 512
N_FOLDS = 5
SOURCE_WEIGHTS = [1, 2, 3]
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each page's host, path, longest matching rule, verdict, and whether its canonical URL is blocklisted."""
    classified = classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word benchmark passage, and report the matching benchmark items."""
    matches = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document. The trusted set is text labeled good and not toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    scored = judge_quality(
        docs, fit_log_ratios(bloom_semi_join(docs, trusted, "doc_id"), docs)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, an over-limit flag, and the number of tokens needing no merges."""
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` fold (one of five).

    Rows with a null id belong to no fold: they are excluded from training and their ``held_out`` is null.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalize the archives, and read the records back through the index."""
    raw_dir = new_scratch_location(spark)
    normalized_dir = new_scratch_location(spark)
    n_pages = warc.write_archives(read_table(spark, data_dir, "pages"), raw_dir)
    warc.validate_completeness(
        warc.normalise_archives(raw_dir, normalized_dir), normalized_dir, n_pages
    )
    raw_dir.remove()
    return warc.read_records(normalized_dir).select(
        F.col("fields")["page-id"].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("fields")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def audited_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Write a manifest of ``docs``; return each document's digests and whether its row in ``copy`` verifies."""
    audited = (
        write_manifest(docs, new_scratch_location(docs.sparkSession))
        .audit(copy)
        .filter(F.col("leaf").isNotNull())
    )
    proof = proof_digest(F.col("proof")).alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with up to three epochs per source.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    docs = read_table(spark, data_dir, "documents")
    sources = materialize(docs.select("source").distinct())
    numbered = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], number=F.lit(1)
    )
    weight = F.lit(SOURCE_WEIGHTS)[F.col("number") % len(SOURCE_WEIGHTS)]
    return mix_sources(docs, numbered.withColumn("weight", weight)).usage()
