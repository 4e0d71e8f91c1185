"""Command-line interface for running jobs from a shell or a scheduler.

The exit status is 1 if the job fails, 2 on a usage error, and 3 if the job completes but finds mismatches,
gaps or failed slices.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward.archive.backfill import (
    REPORT_SCHEMA,
    backfill,
    backfill_strict,
    resume_backfill,
)
from lakeward.archive.paged import PAGE_LOG_SCHEMA, PAGES_PER_WRITE, PagedBackfill
from lakeward.archive.release import release_quarantined
from lakeward.archive.rolling import archive, sweep_late_children
from lakeward.archive.snapshot import copy_snapshot, snapshot_schema
from lakeward.changelog.messages import REJECTED_MESSAGE_SCHEMA
from lakeward.config import Site, read_settings
from lakeward.entities import (
    CHILDREN_FIRST,
    COPY_LOG_SCHEMA,
    JOURNAL_SCHEMA,
    MESSAGE_SCHEMA,
    PARENT,
    Entity,
)
from lakeward.functions.times import DAY, now
from lakeward.maintenance.layout import refile_children, refresh_parent_days
from lakeward.maintenance.mending import (
    WATERMARK_SCHEMA,
    deduplicate,
    upsert_updated_parents,
    repair,
)
from lakeward.plans.gaps import build_gap_report
from lakeward.plans.grids import TimeGrid
from lakeward.plans.halving import ROWS_PER_SLICE
from lakeward.plans.ranges import ARCHIVE_AGE_DAYS, RETENTION_DAYS, TimeRange
from lakeward.reconcile.counts import daily_counts
from lakeward.reconcile.fields import check_fields
from lakeward.reconcile.remote import verify_archive
from lakeward.retention.guarded import (
    archive_and_purge,
    purge_overdue_families,
    preview_purge,
    sweep_orphans,
)
from lakeward.retention.lifecycle import run_lifecycle
from lakeward.retention.purge import purge
from lakeward.retention.restore import restore
from lakeward.session import build_session, path_exists
from lakeward.sources.catalog import run_sql
from lakeward.sources.parquet import ParquetTable, escape_glob
from lakeward.sources.streams import file_stream
from lakeward.streaming.capture import (
    archive_changes,
    archive_messages,
    rejected_image_schema,
    versions_schema,
)

Arguments = argparse.Namespace

FOUND_PROBLEMS = 3


def entity_name(text: str) -> Entity:
    for entity in CHILDREN_FIRST:
        if entity.name == text:
            return entity
    raise argparse.ArgumentTypeError(f"{text!r} is neither parent nor child")


def positive_number(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


OPTIONS = {
    "--start": {"type": datetime.fromisoformat, "help": "first wall time of the range"},
    "--end": {
        "type": datetime.fromisoformat,
        "help": "first wall time after the range",
    },
    "--step-days": {
        "type": positive_number,
        "help": "write after every so many days, so that a stop loses less work",
    },
    "--page-size": {
        "type": positive_number,
        "default": ROWS_PER_SLICE,
        "help": "most rows in a page",
    },
    "--pages-per-write": {
        "type": positive_number,
        "default": PAGES_PER_WRITE,
        "help": "pages to store at once",
    },
    "--max-pages": {
        "type": positive_number,
        "help": "stop after so many pages; the next run goes on from there",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "first edit time to merge (default: the stored mark)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of the run (default: today in the site's zone)",
    },
    "--age-days": {
        "type": positive_number,
        "default": ARCHIVE_AGE_DAYS,
        "help": "age at which a day is archived",
    },
    "--retention-days": {
        "type": positive_number,
        "default": RETENTION_DAYS,
        "help": "age at which a day is purged",
    },
    "--days": {
        "type": positive_number,
        "default": 1,
        "help": "number of daily runs to do, ending with --as-of",
    },
    "--entity": {"type": entity_name, "metavar": "{parent,child}"},
    "--entities": {
        "type": entity_name,
        "nargs": "+",
        "default": CHILDREN_FIRST,
        "metavar": "{parent,child}",
    },
    "--execute": {
        "action": "store_true",
        "help": "really delete; without it, only show what would go",
    },
    "--lake-rows-only": {
        "action": "store_true",
        "help": "don't report rows that aren't archived yet",
    },
    "--target": {"help": "folder of the snapshot table"},
    "--inbox": {"help": "folder in which captured changes arrive as Parquet files"},
    "--raw": {
        "action": "store_true",
        "help": "parent changes arrive as raw messages, as those of children always do",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when all that has arrived is processed",
    },
    "--keys": {"help": "text file with one parent key per line"},
    "--output": {
        "help": "new folder to write the whole report to (default: one under the site's state folder)"
    },
    "statement": {"help": "SQL over the views lake_workflows and lake_results"},
}


def run_backfill(site: Site, args: Arguments) -> None:
    """Archive all families created in a time range and record progress in the copy log."""
    time_range = _time_range(args)
    copy_log = _copy_log(site)
    for chunk in TimeGrid(
        time_range, args.step_days * DAY if args.step_days else time_range.duration
    ):
        copied = backfill(
            site.source,
            site.lake,
            site.quarantine,
            chunk,
            site.zone,
            args.entities,
            copy_log,
        )
        print(f"{chunk.start} to {chunk.end}: copied", copied)


def run_hourly_backfill(site: Site, args: Arguments) -> bool:
    """Archive a time range in all-or-nothing hourly slices and report the slices that failed."""
    report_table = site.state_table(f"{args.entity.name}_slices", REPORT_SCHEMA)
    lake_table = site.lake[args.entity]
    report = backfill_strict(
        site.source,
        lake_table,
        report_table,
        _time_range(args),
        site.zone,
        args.entity,
        _copy_log(site),
    )
    return _report_problems(report.failed, args)


def run_paged_backfill(site: Site, args: Arguments) -> None:
    """Archive a time range page by page, resuming after the last completed page in the page log."""
    tables = (
        site.source,
        site.lake,
        site.quarantine,
        site.state_table("page_log", PAGE_LOG_SCHEMA),
        _copy_log(site),
    )
    job = PagedBackfill(
        args.entity, *tables, _time_range(args), args.page_size, site.zone
    )
    stop_condition = col("page_no") >= args.max_pages if args.max_pages else None
    print(job.run(args.pages_per_write, stop_condition), "pages remain")


def run_resume(site: Site, args: Arguments) -> None:
    """Archive and log the intervals of a time range that are not marked complete in the copy log."""
    result = resume_backfill(
        site.source,
        site.lake,
        site.quarantine,
        _copy_log(site),
        _time_range(args),
        site.zone,
    )
    _write_report(result.daily_summary(), args)


def run_gaps(site: Site, args: Arguments) -> bool:
    """Report the intervals of a time range that are not marked complete in the copy log, and their pending rows."""
    gaps_df = build_gap_report(
        site.source.parents.read(),
        site.source.children.read(),
        _copy_log(site).read(),
        _time_range(args),
    )
    return _report_problems(gaps_df, args)


def run_archive(site: Site, args: Arguments) -> None:
    """Archive the day that has reached the archive age, or an explicit time range."""
    schedule = {"as_of": args.as_of, "age_days": args.age_days, "zone": site.zone}
    _write_report(
        archive(
            site.source, site.lake, site.quarantine, args.start, args.end, **schedule
        ).daily_summary(),
        args,
    )


def run_late_sweep(site: Site, args: Arguments) -> None:
    """Archive late-arriving children whose parent is already archived."""
    _write_report(
        sweep_late_children(
            site.source, site.lake, site.quarantine, site.zone
        ).daily_summary(),
        args,
    )


def run_release(site: Site, args: Arguments) -> None:
    """Archive quarantined rows that have been corrected in the source and remove them from quarantine."""
    _write_report(
        release_quarantined(site.quarantine, site.source, site.lake, site.zone), args
    )


def run_snapshot(site: Site, args: Arguments) -> None:
    """Write a full snapshot of a source table, with timestamps formatted as strings."""
    target = ParquetTable(site.spark, args.target, snapshot_schema(args.entity))
    print(copy_snapshot(args.entity, site.source[args.entity], target))


def run_capture(site: Site, args: Arguments) -> None:
    """Apply CDC events to a lake table, ignoring deletes. The table schema is left unchanged."""
    entity, lake = args.entity, site.lake
    versions = site.state_table(f"{entity.name}_versions", versions_schema(entity))
    if entity is PARENT and not args.raw:
        changes_df = file_stream(site.spark, args.inbox, PARENT.change_schema)
        quarantine = site.state_table("refused_images", rejected_image_schema(PARENT))
        job = archive_changes(
            PARENT, changes_df, lake.parents, quarantine, site.zone, versions
        )
    else:
        messages_df = file_stream(site.spark, args.inbox, MESSAGE_SCHEMA)
        quarantine = site.state_table(
            f"refused_{entity.name}_messages", REJECTED_MESSAGE_SCHEMA
        )
        job = archive_messages(
            entity,
            messages_df,
            lake[entity],
            quarantine,
            site.zone,
            versions,
            lake.parents,
        )
    checkpoint = site.state_path(f"checkpoints/{args.entity.name}")
    if args.once:
        job.drain(checkpoint)
    else:
        job.start(checkpoint).awaitTermination()


def run_count_check(site: Site, args: Arguments) -> bool:
    """Report the days on which source and lake row counts differ."""
    counts_df = daily_counts(
        site.source, site.lake, _time_range(args), site.zone, args.entities
    )
    return _report_problems(counts_df.filter("NOT is_match"), args)


def run_field_check(site: Site, args: Arguments) -> bool:
    """Report every key and field that differs between the source and the lake."""
    entity = args.entity
    lake_df = site.lake[args.entity].read()
    table = site.source[entity]
    source_df = (
        table.lookup(entity.key, lake_df.select(entity.key))
        if args.lake_rows_only
        else table.read()
    )
    return _report_problems(
        check_fields(
            entity, source_df, lake_df, site.zone, args.lake_rows_only
        ).findings,
        args,
    )


def run_range_check(site: Site, args: Arguments) -> bool:
    """Report the days in a time range with count or row mismatches, using only source counts and key lookups."""
    summary_df = verify_archive(
        site.source, site.lake, _time_range(args), site.zone, args.entities
    )
    return _report_problems(
        summary_df.filter("NOT is_match OR missing_rows + differing_rows > 0"), args
    )


def run_purge(site: Site, args: Arguments) -> None:
    """Delete the expired day, or an explicit time range, from the source without checking the lake."""
    time_range = TimeRange.given_or_aged(
        args.start, args.end, _as_of(site, args), args.retention_days
    )
    deleted = purge(
        site.source,
        time_range,
        site.state_table("purged", JOURNAL_SCHEMA),
        dry_run=not args.execute,
    )
    print(
        "deleted" if args.execute else "would delete",
        deleted.parents,
        "parents and",
        deleted.children,
        "children",
    )


def run_verified_purge(site: Site, args: Arguments) -> None:
    """Archive and verify a time range, then purge the families that pass verification."""
    if args.execute:
        _write_report(
            archive_and_purge(
                site.source, site.lake, site.quarantine, _time_range(args), site.zone
            ),
            args,
        )
    else:
        _write_report(preview_purge(site.source, site.lake, _time_range(args)), args)


def run_catch_up(site: Site, args: Arguments) -> None:
    """Purge every family past the retention period whose keys all exist in the lake."""
    as_of = _as_of(site, args)
    if args.execute:
        retained_journal = site.state_table("spared", JOURNAL_SCHEMA)
        _write_report(
            purge_overdue_families(
                site.source, site.lake, as_of, retained_journal, args.retention_days
            ),
            args,
        )
    else:
        _write_report(
            preview_purge(
                site.source, site.lake, TimeRange.older_than(as_of, args.retention_days)
            ),
            args,
        )


def run_orphan_sweep(site: Site, args: Arguments) -> None:
    """Archive and delete orphaned children that have expired based on their own timestamp."""
    schedule = (_as_of(site, args), args.retention_days, site.zone)
    _write_report(
        sweep_orphans(
            site.source, site.lake.children, *schedule, dry_run=not args.execute
        ),
        args,
    )


def run_daily(site: Site, args: Arguments) -> None:
    """Archive the day that has reached the archive age, then purge the expired day."""
    as_of = _as_of(site, args)
    if args.execute:
        tables = (
            site.source,
            site.lake,
            site.quarantine,
            site.state_table("purged", JOURNAL_SCHEMA),
        )
        _write_report(
            run_lifecycle(
                *tables, as_of, args.days, args.age_days, args.retention_days, site.zone
            ),
            args,
        )
    else:
        _write_report(
            preview_purge(
                site.source,
                site.lake,
                TimeRange.aged_day(as_of, args.retention_days, args.days),
            ),
            args,
        )


def run_restore(site: Site, args: Arguments) -> None:
    """Restore purged families from the lake to the source."""
    requests_df = site.spark.read.text(args.keys).toDF(PARENT.key)
    print(
        restore(
            requests_df,
            site.source,
            site.lake,
            site.state_table("restored", JOURNAL_SCHEMA),
            site.zone,
        )
    )


def run_repair(site: Site, args: Arguments) -> None:
    """Insert missing lake rows and replace mismatched ones within a time range."""
    actions_df = repair(
        args.entity, site.source, site.lake[args.entity], _time_range(args), site.zone
    )
    _write_report(actions_df.groupBy("action").count(), args)


def run_merge(site: Site, args: Arguments) -> None:
    """Upsert the parents updated since the last merge."""
    tables = (
        site.source.parents,
        site.lake.parents,
        site.quarantine.parents,
        site.state_table("marks", WATERMARK_SCHEMA),
    )
    _write_report(
        upsert_updated_parents(*tables, args.since, site.zone)
        .groupBy("action")
        .count(),
        args,
    )


def run_refresh(site: Site, args: Arguments) -> None:
    """Overwrite the parent archive's daily partitions from the source, skipping any that would lose a key."""
    _write_report(
        refresh_parent_days(site.source.parents, site.lake.parents, site.zone), args
    )


def run_refile(site: Site, args: Arguments) -> None:
    """Move misplaced archived children to the partition for their parent's day."""
    _write_report(refile_children(site.lake, site.zone), args)


def run_deduplicate(site: Site, args: Arguments) -> None:
    """Deduplicate a lake table by key."""
    _write_report(deduplicate(args.entity, site.lake[args.entity]), args)


def run_statement(site: Site, args: Arguments) -> None:
    """Run a SQL query against the lake."""
    views = {
        "lake_workflows": site.lake.parents.read(),
        "lake_results": site.lake.children.read(),
    }
    _write_report(run_sql(site.spark, args.statement, views=views), args)


# Maps each command to its handler and options. Options in brackets are optional.
COMMANDS: dict[str, tuple[Callable[[Site, Arguments], bool | None], str]] = {
    "backfill": (run_backfill, "--start --end [--step-days] [--entities]"),
    "backfill-hourly": (run_hourly_backfill, "--start --end --entity [--output]"),
    "backfill-pages": (
        run_paged_backfill,
        "--start --end --entity [--page-size] [--pages-per-write] [--max-pages]",
    ),
    "backfill-resume": (run_resume, "--start --end [--output]"),
    "backfill-gaps": (run_gaps, "--start --end [--output]"),
    "archive": (run_archive, "[--as-of] [--age-days] [--start] [--end] [--output]"),
    "sweep-late": (run_late_sweep, "[--output]"),
    "release": (run_release, "[--output]"),
    "snapshot": (run_snapshot, "--entity --target"),
    "capture": (run_capture, "--entity --inbox [--raw] [--once]"),
    "check-counts": (run_count_check, "--start --end [--entities] [--output]"),
    "check-fields": (run_field_check, "--entity [--lake-rows-only] [--output]"),
    "check-range": (run_range_check, "--start --end [--entities] [--output]"),
    "purge": (run_purge, "[--as-of] [--retention-days] [--start] [--end] [--execute]"),
    "purge-verified": (run_verified_purge, "--start --end [--execute] [--output]"),
    "purge-overdue": (
        run_catch_up,
        "[--as-of] [--retention-days] [--execute] [--output]",
    ),
    "purge-orphans": (
        run_orphan_sweep,
        "[--as-of] [--retention-days] [--execute] [--output]",
    ),
    "daily": (
        run_daily,
        "[--as-of] [--days] [--age-days] [--retention-days] [--execute] [--output]",
    ),
    "restore": (run_restore, "--keys"),
    "repair": (run_repair, "--entity --start --end [--output]"),
    "merge-edits": (run_merge, "[--since] [--output]"),
    "refresh-days": (run_refresh, "[--output]"),
    "refile-children": (run_refile, "[--output]"),
    "deduplicate": (run_deduplicate, "--entity [--output]"),
    "sql": (run_statement, "statement [--output]"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.start or args.end:
            _time_range(args)
        settings = read_settings(args.config)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeward").setLevel(logging.INFO)
    site = Site(spark or build_session(settings.get("spark")), settings)
    # Check the output path before running the job, because a purge report cannot be regenerated.
    if args.output and path_exists(site.spark, args.output):
        parser.error(f"{args.output} already exists")
    report_name = (
        f"{now(site.zone):%Y%m%d-%H%M%S}-{args.command}-{uuid.uuid4().hex[:8]}"
    )
    args.output = args.output or site.state_path(f"reports/{report_name}")
    return FOUND_PROBLEMS if args.run(site, args) else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeward", description=__doc__)
    parser.add_argument("--config", required=True, help="the site's TOML file")
    parser.set_defaults(start=None, end=None, output=None)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            required = {"required": True} if option.startswith("--") else {}
            subparser.add_argument(
                option.strip("[]"), **OPTIONS[option.strip("[]")], **required
            )
    return parser


def _time_range(args: Arguments) -> TimeRange:
    return TimeRange(args.start, args.end)


def _as_of(site: Site, args: Arguments) -> date:
    return args.as_of or now(site.zone).date()


def _copy_log(site: Site) -> ParquetTable:
    return site.state_table("copy_log", COPY_LOG_SCHEMA)


def _write_report(report_df: DataFrame, args: Arguments) -> int:
    """Write the full report to Parquet, print a preview, and return the row count."""
    report_df.write.parquet(args.output)
    saved_df = report_df.sparkSession.read.schema(report_df.schema).parquet(
        escape_glob(args.output)
    )
    saved_df.show(truncate=60)
    count = saved_df.count()
    print(f"all {count} rows are in {args.output}")
    return count


def _report_problems(problems_df: DataFrame, args: Arguments) -> bool:
    count = _write_report(problems_df, args)
    print(count, "problems found")
    return count > 0
