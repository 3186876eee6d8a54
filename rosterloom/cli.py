"""Crawl an athlete directory and turn its pages into clean, typed tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from rosterloom.crawl.live import Crawl
from rosterloom.crawl.publishing import LISTED_SITE, LiveRefresh
from rosterloom.crawl.selectors import apply_selector_proposals, selector_repair
from rosterloom.history.snapshots import roster_backfill
from rosterloom.jobs import JOBS, STREAMS
from rosterloom.plans.exports import export_stages
from rosterloom.plans.refresh import STAGE_RETRIES, Refresh
from rosterloom.session import build_session
from rosterloom.sites import RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from rosterloom.sources.tables import Store, create_small_df
from rosterloom.streaming.runner import Streams, await_queries


def _build_site(args: Namespace) -> Site:
    return replace(
        RINGSIDE, listing_url=args.listing_url, profile_base=args.profile_base
    )


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.out, dict(args.at))


def _crawl(spark: SparkSession, args: Namespace) -> None:
    listings = create_small_df(
        spark, [(listing_id,) for listing_id in args.listings], "listing_id bigint"
    )
    crawl = Crawl(spark, args.data, args.run_date, site=_build_site(args))
    requests = crawl.run(listings, read_input(spark, args.data, "slug_rules"))
    requests.groupBy("kind", "status").count().show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    site = _build_site(args)
    if args.repair:
        site = apply_selector_proposals(selector_repair(spark, args.data), site)
    refresh = Refresh(
        args.data, _open_store(spark, args), site, args.strict, args.compat
    )
    if args.only:
        getattr(refresh, args.only)()
    else:
        refresh.run(args.resume)


def _publish(spark: SparkSession, args: Namespace) -> None:
    site = replace(LISTED_SITE, profile_base=args.profile_base)
    store = _open_store(spark, args)
    refresh = LiveRefresh(
        args.data, store, site, args.strict, args.compat, run_date=args.run_date
    )
    refresh.run(args.resume)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    roster_backfill(spark, args.data, args.out, args.redo).groupBy(
        "run_date"
    ).count().show()


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job = JOBS[args.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.out) if accepts_out_dir else job(spark, args.data)
    )
    if args.save:
        result = Store(spark, args.out).table(f"results/{args.job}").replace(result)
    result.show()


def _run_streams(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.out)
    runner = Streams(
        args.data, store, args.interval, args.files_per_batch, args.max_lateness
    )
    await_queries(*(STREAMS[name](runner) for name in args.streams))


def _export(spark: SparkSession, args: Namespace) -> None:
    export_stages(_open_store(spark, args), args.to)


def _print_table_paths(spark: SparkSession, args: Namespace) -> None:
    table = _open_store(spark, args).table(args.table)
    print(*(table.unused_folders() if args.unused else table.folders()), sep="\n")


def _build_parser() -> ArgumentParser:
    data, out, at, listing, profile, run_date, modes = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    out.add_argument("--out", required=True, help="the folder of the output tables")
    at.add_argument(
        "--at",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="the address of a published table that is not in the output folder",
    )
    listing.add_argument(
        "--listing-url", default=RINGSIDE.listing_url, help="a URL template"
    )
    profile.add_argument(
        "--profile-base", default=RINGSIDE.profile_base, help="precedes a slug"
    )
    run_date.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    modes.add_argument(
        "--strict", action="store_true", help="replace nothing if pages are missing"
    )
    modes.add_argument(
        "--compat", action="store_true", help="read percents by two characters"
    )
    parser = ArgumentParser("rosterloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, action, summary, *parents) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=list(parents))
        subparser.set_defaults(action=action)
        return subparser

    summary = "crawl the site and publish the athlete table"
    publish = add_command(
        "publish", _publish, summary, data, out, at, profile, run_date, modes
    )
    publish.add_argument("--resume", action="store_true", help="finish the latest run")

    summary = "fetch the site into the fetch logs"
    crawl = add_command("crawl", _crawl, summary, data, listing, profile, run_date)
    crawl.add_argument("listings", type=int, nargs="+", metavar="LISTING_ID")

    summary = "publish the athlete table from the logs"
    refresh = add_command(
        "refresh", _refresh, summary, data, out, at, listing, profile, modes
    )
    scope_group = refresh.add_mutually_exclusive_group()
    scope_group.add_argument("--only", choices=STAGE_RETRIES, help="run a single stage")
    scope_group.add_argument(
        "--resume", action="store_true", help="finish the latest run"
    )
    refresh.add_argument(
        "--repair", action="store_true", help="mend broken selectors first"
    )

    backfill = add_command(
        "backfill", _backfill, "store the roster of each archived run", data, out
    )
    backfill.add_argument(
        "--redo", type=date.fromisoformat, nargs="+", default=(), metavar="DATE"
    )

    add_command("jobs", None, "list the jobs")
    run = add_command("run", _run_job, "run a job and show its first rows", data, out)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--save", action="store_true", help="store all its rows as results/JOB"
    )

    follow = add_command(
        "follow", _run_streams, "keep tables current as files arrive", data, out
    )
    follow.add_argument("streams", choices=STREAMS, nargs="+")
    follow.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    follow.add_argument("--files-per-batch", type=int)
    follow.add_argument("--max-lateness", help="forget fetch ids after '30 days' or so")

    export = add_command(
        "export", _export, "copy the roster and stats to a new data folder", out, at
    )
    export.add_argument("--to", required=True)

    locate = add_command(
        "locate", _print_table_paths, "print the folders that hold a table", out, at
    )
    locate.add_argument("table")
    locate.add_argument("--unused", action="store_true", help="those that no longer do")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(f"{name:26}{job.__doc__.splitlines()[0].replace('``', '')}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterloom").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
