"""Extract text blocks from a crawl index and its archives, and publish a pinned snapshot or a deduplicated release."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from proofmill.functions.sql import exprs
from proofmill.operators.crawl import blocks, captures, records
from proofmill.operators.crawl.blocks import BlockSettings
from proofmill.operators.crawl.fetching import FetchSettings, fetch_ranges
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import count_rows_per_key, require_empty
from proofmill.plans.web_dedup import (
    THIRD_PARTY_POLICY,
    DedupOptions,
    write_deduplicated,
)
from proofmill.scratch import materialize, scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import is_object_table
from proofmill.sources.pins import digest_inputs
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import CRAWL_CAPTURES, STORED_OBJECTS


@dataclass(frozen=True)
class CrawlOptions:
    """Options for fetching and splitting pages. With `strict`, bad rows fail the job instead of being quarantined."""

    blocks: BlockSettings = BlockSettings()
    max_html_bytes: int = records.MAX_HTML_BYTES
    strict: bool = False
    fetching: FetchSettings = FetchSettings()


def _read_pages(
    ranges: DataFrame, archives: Source, options: CrawlOptions
) -> DataFrame:
    """Read, verify and split each range in one pass; the HTML itself is never shuffled or stored."""
    if is_object_table(archives):
        fetched = records.extract_ranges(
            ranges, read_table(ranges.sparkSession, archives, STORED_OBJECTS)
        )
    else:
        fetched = fetch_ranges(
            ranges,
            records.create_archive_reader(ranges.sparkSession, archives),
            options.fetching,
        )
    verified = records.verify_records(fetched, options.max_html_bytes)
    return materialize(blocks.split_pages(verified, options.blocks), "pages")


def _get_failed_ranges(pages: DataFrame) -> DataFrame:
    failed = pages.filter("outcome != 'ok' OR size(blocks) = 0")
    return failed.selectExpr(
        *captures.RANGE_KEY,
        "url",
        "if(outcome = 'ok', 'no_blocks', outcome) AS problem",
    )


def _quarantine(options: CrawlOptions, **tables: DataFrame) -> dict[str, DataFrame]:
    """Return the quarantine tables to publish. In strict mode, raise if any of them is non-empty."""
    if options.strict:
        for name, df in tables.items():
            require_empty(df, f"there are {name.replace('_', ' ')}")
    return tables


def _collect_provenance(pages: DataFrame) -> dict:
    crawl_ids = (
        pages.filter("outcome = 'ok'")
        .agg(*exprs("sort_array(collect_set(crawl_id))"))
        .first()[0]
    )
    return {
        "crawl_ids": crawl_ids,
        "third_party_crawled_content": True,
        "redistribution": THIRD_PARTY_POLICY,
    }


def snapshot_blocks(
    spark: SparkSession,
    index: Source,
    archives: Source,
    output: str,
    options: CrawlOptions = CrawlOptions(),
    reuse_manifest: bool = False,
) -> Release:
    """Publish the `blocks` of each target's first captures, and a `record_manifest` listing those captures.

    With `reuse_manifest`, `index` is a previous record manifest and all its rows are read. The
    release manifest pins the blocks by checksum and can be passed directly to the deduplication job.
    `archives` is an object table, or the directory or base URL of the archive files.
    """
    captures_df = read_table(spark, index, CRAWL_CAPTURES)
    with scratch_scope(spark):
        quarantine = _quarantine(
            options, rejected_captures=captures.rejected_captures(captures_df)
        )
        ranges = records.deduplicate_ranges(captures_df)
        if not reuse_manifest:
            selected = materialize(
                captures.select_captures(captures_df), "selected-captures"
            )
            quarantine |= _quarantine(
                options,
                capture_shortfalls=captures.capture_shortfalls(captures_df, selected),
            )
            ranges = ranges.join(
                selected.select(*captures.RANGE_KEY).distinct(),
                list(captures.RANGE_KEY),
                "left_semi",
            )
        pages = _read_pages(ranges, archives, options)
        quarantine |= _quarantine(options, failed_ranges=_get_failed_ranges(pages))

        release = new_release(spark, output).write(
            parquet={"blocks": blocks.build_crawl_documents(pages)},
            csv={"record_manifest": pages.select(*captures_df.columns), **quarantine},
        )
        digests, source_counts, provenance = run_concurrently(
            spark,
            lambda: digest_inputs(
                spark,
                {name: release.path(name) for name in ("blocks", "record_manifest")},
            ),
            lambda: blocks.source_summary(release.table("blocks")).first().asDict(),
            lambda: _collect_provenance(pages),
        )
        return release.publish(
            "crawl_block_snapshot",
            snapshot_sha256=digests["blocks"]["sha256"],
            snapshot_bytes=digests["blocks"]["bytes"],
            block_rows=release.rows("blocks"),
            record_manifest=digests["record_manifest"],
            counts=source_counts,
            parameters=asdict(options),
            **provenance,
        )


def deduplicate_crawl(
    spark: SparkSession,
    manifest: Source,
    archives: Source,
    output: str,
    options: CrawlOptions = CrawlOptions(),
    dedup: DedupOptions = DedupOptions(),
) -> Release:
    """Deduplicate the blocks from all ranges in the manifest and publish them with the standard audit tables.

    Ranges that share a record ID are quarantined because their block IDs would collide.
    """
    captures_df = read_table(spark, manifest, CRAWL_CAPTURES)
    with scratch_scope(spark):
        quarantine = _quarantine(
            options,
            rejected_captures=captures.rejected_captures(captures_df),
            repeated_ranges=count_rows_per_key(captures_df, captures.RANGE_KEY).filter(
                "key_rows > 1"
            ),
        )
        pages = _read_pages(records.deduplicate_ranges(captures_df), archives, options)
        duplicate_ids = count_rows_per_key(pages, ["warc_record_id"]).filter(
            "key_rows > 1"
        )
        pages = skew_safe_join(
            pages, materialize(duplicate_ids, "shared-ids"), "warc_record_id"
        ).selectExpr(
            "* EXCEPT (outcome)",
            "if(key_rows IS NULL, outcome, 'shared_record_id') AS outcome",
        )
        quarantine |= _quarantine(options, failed_ranges=_get_failed_ranges(pages))
        documents = materialize(
            blocks.build_crawl_documents(pages.filter("outcome = 'ok'")), "documents"
        )
        release = write_deduplicated(documents, output, dedup, expected={}).write(
            csv=quarantine
        )
        return release.publish(
            "crawl_dedup", extraction=asdict(options), **_collect_provenance(pages)
        )
