"""Run one of the jobs and print where it published."""

import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from proofmill.errors import DataQualityError
from proofmill.operators.assets.profiles import ReleasePolicy
from proofmill.operators.assets.snapshots import mirror_downloader, web_downloader
from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.claims.packets import PacketRules
from proofmill.operators.crawl.blocks import BlockSettings
from proofmill.operators.crawl.fetching import FetchSettings
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.digests import DEFAULT_DEPTH
from proofmill.operators.evidence_graph.analysis import REPORTS
from proofmill.operators.governance.cases import FRESH_DAYS
from proofmill.operators.inference.chat_client import ChatClient
from proofmill.operators.inference.services import ModelSettings
from proofmill.plans import (
    archive_index,
    asset_snapshot,
    case_governance,
    claim_disposition,
    crawl,
    dedup_update,
    evidence_graph,
    model_review,
    procurement_audit,
    range_fetch,
    similarity_index,
    store_pin,
    training_release,
    web_dedup,
)
from proofmill.plans.services import Services
from proofmill.session import build_session
from proofmill.sources import catalog, tables
from proofmill.sources.database import Database
from proofmill.sources.files import Source, read_table
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.pins import Pin
from proofmill.sources.releases import Release, new_release, require_release
from proofmill.streaming import monitors
from proofmill.workers import EngineResources

_PATHS = {
    "archives": "object table, folder or web address that holds the archive files",
    "arrivals": "folder in which Parquet files arrive",
    "cases": "business cases",
    "catalog": "asset catalog",
    "claims": "claims, or with --database their table there",
    "documents": "document snapshot",
    "earlier": "output folder whose current release is to be updated",
    "index": "crawl index or record manifest",
    "links": "evidence links",
    "pinned": "output folder of store-pin",
    "published": "output folder whose current release is to be read",
    "query": f"SQL text, or one of the evidence reports {', '.join(REPORTS)}",
    "projects": "tenders with their suppliers and evidence files",
    "scores": "panel scores",
    "store": "object table, or folder with one subfolder per bucket",
    "takedown": "table with the doc_id of each document to withdraw",
    "output": "folder to publish in",
}

_OPTIONS = {
    "as_files": "pin the part files of a Parquet table, not the objects in its rows",
    "attempts": "times that a throttled request is sent before its task fails",
    "band_rows": "signature slots per band",
    "bucket": "the only bucket that files are read from",
    "buckets": "buckets of the index; 0 keeps those that it has, and gives a new one a bucket per shuffle partition",
    "call_journal": "folder that keeps live model calls for later runs",
    "calls_per_task": "model calls that a task has in flight at once",
    "challenger": "name of the model to compare with",
    "challenger_log": "recorded calls of that model",
    "challenger_version": "version of that model",
    "clusters_only": "write no tables about pairs, and so need no budget",
    "connections": "tasks that fetch at once; 0 for one per shuffle partition",
    "crawl_index": "crawl index to compare the records with",
    "database": "JDBC address to read the claims from, and to replace the table claim_disposition in",
    "depth": "levels of the digest tree below its root; 0 to choose by the number of objects",
    "every": "keep running, at an interval such as '1 minute'; by default, catch up and stop",
    "fail_on_warnings": "also stop on warnings about the manifests",
    "files": "table with one row per file, if the main input does not list them",
    "fresh_days": "days before the review after which evidence is stale",
    "labels": "human photo labels to evaluate against",
    "local_store": "store whose good copies are adopted instead of fetched",
    "max_blocks": "most blocks taken from a page",
    "max_gap": "most unwanted bytes between two ranges of one request",
    "max_model_errors": "unsuccessful model runs that a strict run allows",
    "max_pair_slots": "most document pairs that the band buckets may hold",
    "max_tokens": "longest model reply",
    "min_chars": "shortest text that counts as a block",
    "min_ocr_confidence": "lowest mean confidence of a legible scan",
    "min_quality_score": "lowest score of a released asset",
    "mirror": "object table whose asset-origin bucket stands in for downloads",
    "model": "name of the model",
    "model_client": "module:function that builds a model client",
    "model_url": "address of a chat-completions server; its key is read from PROOFMILL_MODEL_KEY",
    "model_version": "version of the model",
    "ocr_cpus": "CPUs that one OCR engine needs",
    "ocr_engine": "module:function that builds an OCR engine",
    "ocr_engines": "most OCR engines at once; 0 for as many as fit",
    "ocr_gpus": "GPUs, or the share of one, that one OCR engine needs",
    "ocr_log": "recorded OCR lines",
    "pins": "JSON file with the expected sha256, bytes, rows or columns of inputs, by their names",
    "portable_hashes": "band by the slow BLAKE2b signatures that other systems can reproduce",
    "profile": f"one of {', '.join(evidence_graph.PROFILES)}",
    "prompt_version": "version of the prompts; a new one has the model asked afresh",
    "provider": "who runs the model",
    "refetch": "fetch every file again",
    "requests_per_task": "model calls that a task makes before its replies are stored",
    "requirements": "table of case_id and evidence_type, if the cases do not list theirs",
    "response_log": "recorded model calls",
    "reuse_manifest": "the index is an earlier run's record manifest",
    "schema_version": "version of the reply schemas",
    "shingle_size": "words per shingle",
    "slots": "slots of a MinHash signature",
    "snapshot_metadata": "JSON file that pins the input, such as a block snapshot's manifest",
    "store_is_snapshot": "the store is the output folder of asset-snapshot",
    "strict": "stop on bad input instead of only reporting it",
    "suppliers": "table with one row per supplier, if the projects do not list them; needs --files",
    "tasks": "tasks that call the model at once",
    "temperature": "sampling temperature of the model",
    "threshold": "lowest Jaccard similarity of duplicates",
    "timeout_seconds": "longest wait for a reply",
}

_DEDUP_DEFAULTS = {
    "threshold": DedupSettings.threshold,
    "shingle_size": DedupSettings.shingle_size,
    "slots": DedupSettings.slots,
    "band_rows": DedupSettings.band_rows,
    "portable_hashes": False,
}
_BUDGET_DEFAULTS = {
    "max_pair_slots": web_dedup.DedupOptions.max_pair_slots,
    "clusters_only": False,
}
_BLOCK_DEFAULTS = {
    "min_chars": BlockSettings.min_chars,
    "max_blocks": BlockSettings.max_blocks,
}
_MODEL_DEFAULTS = vars(ModelSettings())
_SERVICE_DEFAULTS = {
    **dict.fromkeys(
        (
            "ocr_log",
            "response_log",
            "ocr_engine",
            "model_client",
            "model_url",
            "call_journal",
        )
    ),
    **_MODEL_DEFAULTS,
    **{
        f"ocr_{name}": getattr(EngineResources, name)
        for name in ("cpus", "gpus", "engines")
    },
}
_FETCH_DEFAULTS = {
    name: getattr(FetchSettings, name)
    for name in ("max_gap", "timeout_seconds", "attempts", "connections")
}
_ASSET_DEFAULTS = {"pins": None, "store_is_snapshot": False, "strict": False}


def _select_args(args: Namespace, names: dict) -> dict:
    return {name: getattr(args, name) for name in names if name in args}


def _build_dedup_options(args: Namespace) -> web_dedup.DedupOptions:
    return web_dedup.DedupOptions(
        DedupSettings(**_select_args(args, _DEDUP_DEFAULTS)),
        **_select_args(args, _BUDGET_DEFAULTS),
    )


def _build_crawl_options(args: Namespace) -> crawl.CrawlOptions:
    fetching = FetchSettings(**_select_args(args, _FETCH_DEFAULTS))
    return crawl.CrawlOptions(
        BlockSettings(**_select_args(args, _BLOCK_DEFAULTS)),
        strict=args.strict,
        fetching=fetching,
    )


def _load_pins(spark: SparkSession, args: Namespace) -> dict[str, Pin]:
    declared = SharedPath(spark, args.pins).read_json() if args.pins else {}
    return {name: Pin(**fields) for name, fields in declared.items()}


def _resolve_asset_store(spark: SparkSession, args: Namespace) -> Source:
    return (
        asset_snapshot.snapshot_objects(spark, args.store)
        if args.store_is_snapshot
        else args.store
    )


def _build_services(args: Namespace) -> Services:
    engine, client = (
        name and resolve_name(name) for name in (args.ocr_engine, args.model_client)
    )
    if args.model_url:
        client = partial(
            ChatClient, args.model_url, os.environ.get("PROOFMILL_MODEL_KEY", "")
        )
    model = ModelSettings(**_select_args(args, _MODEL_DEFAULTS))
    needs = EngineResources(args.ocr_cpus, args.ocr_gpus, args.ocr_engines)
    return Services(
        args.ocr_log,
        args.response_log,
        engine,
        client,
        model,
        args.call_journal,
        ocr_resources=needs,
    )


def _web_dedup(spark: SparkSession, args: Namespace) -> Release:
    """Remove near duplicates from a document snapshot."""
    metadata = (
        args.snapshot_metadata and SharedPath(spark, args.snapshot_metadata).read_json()
    )
    return web_dedup.run(
        spark, args.documents, args.output, _build_dedup_options(args), metadata
    )


def _dedup_update(spark: SparkSession, args: Namespace) -> Release:
    """Add new documents to a deduplicated release."""
    earlier = require_release(spark, args.earlier)
    return dedup_update.run(
        spark, earlier, args.documents, args.output, _build_dedup_options(args)
    )


def _index_add(spark: SparkSession, args: Namespace) -> Release:
    """Look documents up in the similarity index of the output folder, and add them to it."""
    return similarity_index.ingest(
        spark,
        args.output,
        args.documents,
        _build_dedup_options(args).settings,
        args.buckets,
    )


def _index_lookup(spark: SparkSession, args: Namespace) -> Release:
    """Find each document's closest copy in a similarity index, which stays as it is."""
    verdicts = similarity_index.look_up(
        spark, args.published, args.documents, _build_dedup_options(args).settings
    )
    return (
        new_release(spark, args.output)
        .write(parquet={"verdicts": verdicts})
        .publish("similarity_lookup")
    )


def _index_compact(spark: SparkSession, args: Namespace) -> Release:
    """Merge the small segments of the similarity index in the output folder, or give it another number of buckets."""
    return similarity_index.compact(spark, args.output, args.buckets)


def _index_withdraw(spark: SparkSession, args: Namespace) -> Release:
    """Take documents out of the similarity index in the output folder, and find the copies of them that remain."""
    return similarity_index.remove_documents(spark, args.output, args.takedown)


def _archive_index(spark: SparkSession, args: Namespace) -> Release:
    """Rebuild the index of the records in web archives."""
    return archive_index.run(
        spark, args.archives, args.output, args.crawl_index, args.strict
    )


def _range_fetch(spark: SparkSession, args: Namespace) -> Release:
    """Fetch the archive ranges of a record manifest in few requests."""
    settings = FetchSettings(**_select_args(args, _FETCH_DEFAULTS))
    return range_fetch.run(
        spark, args.index, args.archives, args.output, settings, args.strict
    )


def _store_pin(spark: SparkSession, args: Namespace) -> Release:
    """Pin a whole store with a tree of digests."""
    return store_pin.pin(
        spark, args.store, args.output, args.depth or None, args.as_files
    )


def _store_verify(spark: SparkSession, args: Namespace) -> Release:
    """List the objects in which a store differs from its pin."""
    report = store_pin.verify(
        spark, args.store, require_release(spark, args.pinned), args.output
    )
    if args.strict:
        store_pin.require_identical(report)
    return report


def _sql(spark: SparkSession, args: Namespace) -> Release:
    """Answer a SQL query from the tables of a release, as the table answer."""
    source = require_release(spark, args.published)
    text = REPORTS.get(args.query, args.query)
    release = new_release(spark, args.output).write(
        parquet={"answer": catalog.query(source, text)}
    )
    return release.publish("sql", source_release=str(source.folder), query=text)


def _crawl_snapshot(spark: SparkSession, args: Namespace) -> Release:
    """Extract the text blocks of wanted pages from a crawl."""
    return crawl.snapshot_blocks(
        spark,
        args.index,
        args.archives,
        args.output,
        _build_crawl_options(args),
        args.reuse_manifest,
    )


def _crawl_dedup(spark: SparkSession, args: Namespace) -> Release:
    """Extract and deduplicate the text blocks of a record manifest."""
    return crawl.deduplicate_crawl(
        spark,
        args.index,
        args.archives,
        args.output,
        _build_crawl_options(args),
        _build_dedup_options(args),
    )


def _asset_snapshot(spark: SparkSession, args: Namespace) -> Release:
    """Fetch the assets that a snapshot lacks."""
    download = (
        mirror_downloader(read_table(spark, args.mirror, tables.STORED_OBJECTS))
        if args.mirror
        else web_downloader()
    )
    return asset_snapshot.run(
        spark,
        args.catalog,
        args.output,
        download,
        args.local_store,
        args.refetch,
        args.strict,
    )


def _training_release(spark: SparkSession, args: Namespace) -> Release:
    """Publish the assets that are fit for training."""
    policy = ReleasePolicy(args.min_quality_score)
    pin = _load_pins(spark, args).get("catalog")
    return training_release.run(
        spark,
        args.catalog,
        _resolve_asset_store(spark, args),
        args.output,
        policy,
        pin,
        args.strict,
    )


def _case_governance(spark: SparkSession, args: Namespace) -> Release:
    """Check the evidence of business cases and publish agent context."""
    sources = case_governance.CaseSources(
        args.cases,
        args.links,
        args.catalog,
        _resolve_asset_store(spark, args),
        args.requirements,
    )
    return case_governance.run(
        spark,
        sources,
        args.output,
        args.fresh_days,
        _load_pins(spark, args),
        args.strict,
    )


def _evidence_graph(spark: SparkSession, args: Namespace) -> Release:
    """Build the evidence and review tasks of claims."""
    options = evidence_graph.GraphOptions(
        args.profile,
        args.max_model_errors,
        args.strict,
        args.fail_on_warnings,
        bucket=args.bucket,
    )
    return evidence_graph.run(
        spark,
        args.claims,
        args.store,
        args.output,
        args.labels,
        options,
        _build_services(args),
        args.files,
    )


def _model_review(spark: SparkSession, args: Namespace) -> Release:
    """Compare two models' damage findings on the claims' photos."""
    incumbent = _build_services(args)
    other_model = replace(
        incumbent.model, model=args.challenger, model_version=args.challenger_version
    )
    models = [
        incumbent,
        replace(incumbent, model=other_model, response_log=args.challenger_log),
    ]
    budget = args.max_model_errors if args.strict else None
    return model_review.run(
        spark, args.claims, args.store, args.output, models, budget, args.bucket
    )


def _claim_disposition(spark: SparkSession, args: Namespace) -> Release:
    """Recommend a disposition for each claim."""
    database = Database(args.database) if args.database else None
    claims = (
        database.read_snapshot(spark, args.claims, "claim_id")
        if database
        else args.claims
    )
    options = claim_disposition.DispositionOptions(
        PacketRules(args.bucket, min_ocr_confidence=args.min_ocr_confidence)
    )
    return claim_disposition.run(
        spark, claims, args.store, args.output, _build_services(args), options, database
    )


def _procurement_audit(spark: SparkSession, args: Namespace) -> Release:
    """Audit tenders for conflicted experts."""
    options = procurement_audit.AuditOptions(
        args.bucket, args.min_ocr_confidence, args.strict
    )
    projects = args.projects
    if args.suppliers and args.files:
        projects = procurement_audit.read_normalized_projects(
            spark, projects, args.suppliers, args.files
        )
    return procurement_audit.run(
        spark,
        projects,
        args.scores,
        args.store,
        args.output,
        _build_services(args),
        options,
    )


def _watch_claims(spark: SparkSession, args: Namespace) -> monitors.Monitor:
    """Check the packets of arriving claims."""
    return monitors.claim_intake(
        monitors.read_parquet_stream(spark, args.arrivals, tables.CLAIMS),
        args.store,
        args.output,
    )


def _watch_conflicts(spark: SparkSession, args: Namespace) -> monitors.Monitor:
    """Keep the table of contradicting evidence current."""
    return monitors.evidence_conflicts(
        monitors.read_parquet_stream(spark, args.arrivals, tables.EVIDENCE_LINKS),
        args.output,
    )


def _watch_responses(spark: SparkSession, args: Namespace) -> monitors.Monitor:
    """Keep the ledger of model replies current."""
    return monitors.response_ledger(
        monitors.read_parquet_stream(spark, args.arrivals, tables.MODEL_RESPONSES),
        args.output,
    )


def _watch_model_errors(spark: SparkSession, args: Namespace) -> monitors.Monitor:
    """Keep the model's daily error rate and latency current."""
    return monitors.model_error_budget(
        monitors.read_parquet_stream(spark, args.arrivals, tables.MODEL_RESPONSES),
        args.output,
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser("proofmill", description=__doc__)
    commands = parser.add_subparsers(metavar="job", required=True)

    def add(job: Callable, *paths: str, **defaults) -> None:
        command = commands.add_parser(
            job.__name__[1:].replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        command.set_defaults(job=job)
        for name in (*paths, "output"):
            command.add_argument(name, help=_PATHS[name])
        for name, default in defaults.items():
            flag = f"--{name.replace('_', '-')}"
            if default is False:
                command.add_argument(flag, action="store_true", help=_OPTIONS[name])
            elif default is None:
                command.add_argument(flag, help=_OPTIONS[name])
            else:
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"{_OPTIONS[name]} ({default})",
                )

    add(
        _web_dedup,
        "documents",
        snapshot_metadata=None,
        **_DEDUP_DEFAULTS,
        **_BUDGET_DEFAULTS,
    )
    add(
        _dedup_update,
        "earlier",
        "documents",
        **_DEDUP_DEFAULTS,
        max_pair_slots=_BUDGET_DEFAULTS["max_pair_slots"],
    )
    add(_index_add, "documents", buckets=0, **_DEDUP_DEFAULTS)
    add(_index_lookup, "published", "documents", **_DEDUP_DEFAULTS)
    add(_index_compact, buckets=0)
    add(_index_withdraw, "takedown")
    add(_archive_index, "archives", crawl_index=None, strict=False)
    add(_range_fetch, "index", "archives", strict=False, **_FETCH_DEFAULTS)
    add(
        _crawl_snapshot,
        "index",
        "archives",
        reuse_manifest=False,
        strict=False,
        **_FETCH_DEFAULTS,
        **_BLOCK_DEFAULTS,
    )
    add(
        _crawl_dedup,
        "index",
        "archives",
        strict=False,
        **_FETCH_DEFAULTS,
        **_BLOCK_DEFAULTS,
        **_DEDUP_DEFAULTS,
        **_BUDGET_DEFAULTS,
    )
    add(_store_pin, "store", depth=DEFAULT_DEPTH, as_files=False)
    add(_store_verify, "store", "pinned", strict=False)
    add(_sql, "published", "query")
    add(
        _asset_snapshot,
        "catalog",
        local_store=None,
        mirror=None,
        refetch=False,
        strict=False,
    )
    add(
        _training_release,
        "catalog",
        "store",
        min_quality_score=ReleasePolicy.min_quality_score,
        **_ASSET_DEFAULTS,
    )
    add(
        _case_governance,
        "cases",
        "links",
        "catalog",
        "store",
        requirements=None,
        fresh_days=FRESH_DAYS,
        **_ASSET_DEFAULTS,
    )
    graph = {
        "profile": "baseline",
        "max_model_errors": 0,
        "strict": False,
        "fail_on_warnings": False,
    }
    add(
        _evidence_graph,
        "claims",
        "store",
        files=None,
        labels=None,
        bucket=TRUSTED_BUCKET,
        **graph,
        **_SERVICE_DEFAULTS,
    )
    review = {
        "challenger": "challenger",
        "challenger_version": "1",
        "challenger_log": None,
        "max_model_errors": 0,
    }
    add(
        _model_review,
        "claims",
        "store",
        bucket=TRUSTED_BUCKET,
        strict=False,
        **review,
        **_SERVICE_DEFAULTS,
    )
    packets = {
        "bucket": TRUSTED_BUCKET,
        "min_ocr_confidence": PacketRules.min_ocr_confidence,
    }
    add(
        _claim_disposition,
        "claims",
        "store",
        database=None,
        **packets,
        **_SERVICE_DEFAULTS,
    )
    audit = {"suppliers": None, "files": None, **vars(procurement_audit.AuditOptions())}
    add(_procurement_audit, "projects", "scores", "store", **audit, **_SERVICE_DEFAULTS)
    add(_watch_claims, "arrivals", "store", every=None)
    for watch in (_watch_conflicts, _watch_responses, _watch_model_errors):
        add(watch, "arrivals", every=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Return 0 after publishing, and 1 if the data stopped the job."""
    args = _parser().parse_args(arguments)
    try:
        result = args.job(build_session(), args)
    except DataQualityError as error:
        print(f"the data stopped the job: {error}", file=sys.stderr)
        return 1
    if isinstance(result, monitors.Monitor):
        trigger = (
            {"processingTime": args.every} if args.every else {"availableNow": True}
        )
        result.start(**trigger).awaitTermination()
    print(result.folder if isinstance(result, Release) else args.output)
    return 0
