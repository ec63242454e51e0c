"""Apply one corpus operator to Parquet tables: ``python -m reelmine.llm COMMAND --OPTION PATH ... --output PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmine.llm import (
    decontamination,
    language_id,
    packing,
    quality,
    secret_scan,
    token_counts,
    url_filter,
    warc,
)
from reelmine.llm.jaccard_join import jaccard_join
from reelmine.llm.manifest import Manifest, write_manifest
from reelmine.llm.mixing import mix_sources
from reelmine.llm.spelling import group_spelling_variants, extract_words
from reelmine.llm.substring_dedup import remove_repeated_passages
from reelmine.session import build_session
from reelmine.sources.files import Location


def judge_urls(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Flag pages whose canonical URL is on the blocklist."""
    return url_filter.classify_urls(pages, blocklist)


def remove_passages(docs: DataFrame) -> DataFrame:
    """Remove 50-word passages that already appear in an earlier document."""
    return remove_repeated_passages(docs)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its matches."""
    return jaccard_join(docs)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Flag word spans that match a benchmark passage."""
    return decontamination.find_benchmark_passages(docs, benchmark)


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Tokenise the documents and pack them into padded sequences of 1024 token ids."""
    return packing.assemble_sequences(packing.pack_documents(docs))


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Compute quality metrics for each document and score it against a trusted corpus."""
    return quality.judge_quality(docs, quality.fit_log_ratios(trusted, docs))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace credentials with a placeholder and report their positions."""
    return secret_scan.mask_secrets(docs)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count the bytes and tokens in each document."""
    return token_counts.count_tokens(docs)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train a classifier on labelled texts and predict each document's language."""
    return language_id.identify_languages(
        docs, language_id.fit_language_model(labelled)
    )


def normalise_archives(archives: Location, normalised: Location) -> DataFrame:
    """Rewrite gzipped web archives as splittable files in a new directory and return a per-archive report."""
    return warc.normalise_archives(archives, normalised)


def build_manifest(docs: DataFrame, manifest: Location) -> DataFrame:
    """Write a Merkle manifest to a new directory and return each document's digests."""
    return write_manifest(docs, manifest).proofs().drop("proof")


def audit_documents(docs: DataFrame, manifest: Location) -> DataFrame:
    """List the documents that were changed, removed or added since a manifest was built."""
    return (
        Manifest.open(manifest)
        .audit(docs)
        .filter("NOT verified")
        .select("doc_id", "leaf", "found_leaf")
    )


def compare_manifests(earlier: Location, later: Location) -> DataFrame:
    """List the documents that differ between two versions of a table, using only their manifests."""
    return Manifest.open(later).changes_since(Manifest.open(earlier))


def group_spellings(docs: DataFrame) -> DataFrame:
    """Map each vocabulary word to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spelling_variants(extract_words(docs))


def mix_shards(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mix sources into shards of shuffled text blocks, using a table of per-source weights."""
    return (
        mix_sources(docs, weights)
        .blocks(docs)
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )


COMMANDS = (
    judge_urls,
    remove_passages,
    group_near_duplicates,
    find_benchmark_passages,
    pack_sequences,
    judge_quality,
    redact_secrets,
    count_tokens,
    identify_languages,
    normalise_archives,
    build_manifest,
    audit_documents,
    compare_manifests,
    group_spellings,
    mix_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exposing its parameters as CLI options, and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(prog="reelmine.llm", allow_abbrev=False)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for name in (*inspect.signature(command).parameters, "output"):
            subcommand.add_argument(f"--{name}", required=True, metavar="PATH")
    options = vars(parser.parse_args(argv))

    spark, command = build_session("reelmine corpus"), options["command"]
    inputs = [
        (
            Location(spark, options[name])
            if parameter.annotation is Location
            else spark.read.parquet(options[name])
        )
        for name, parameter in inspect.signature(command).parameters.items()
    ]
    Location(spark, options["output"]).require_absent()
    command(*inputs).write.parquet(options["output"])


if __name__ == "__main__":
    main()
