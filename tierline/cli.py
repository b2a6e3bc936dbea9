"""Command-line interface for the launch-bonus jobs. Timestamps are timezone-naive, e.g. 2026-10-01 or 2026-10-01T06:00."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierline.errors import TierlineError
from tierline.operators.campaigns import NewCampaign
from tierline.operators.joins import create_id_df
from tierline.operators.old_trackings import normalize_old_trackings
from tierline.plans import campaigns, legacy, posting, reports, upgrade
from tierline.plans.attribution import publish_attribution
from tierline.plans.case_file import CASE_TRACKINGS, publish_case_file
from tierline.plans.change_feed import CHANGE_FEED, AFFECTED_SPONSORS, publish_changes
from tierline.plans.closing import close_books
from tierline.plans.generate import generate_awards
from tierline.plans.ingest import ingest
from tierline.plans.load import load, load_changed_sponsors
from tierline.plans.migration import migrate
from tierline.plans.pay_day import run_payouts
from tierline.plans.payouts import SecondHalves
from tierline.plans.state import find_state_violations
from tierline.plans.validation import validate_load
from tierline.plans.warehouse import store_in_catalog
from tierline.queries.catalog import discover_queries
from tierline.session import build_session
from tierline.sources.store import Snapshot, compact
from tierline.sources.tables import Sources
from tierline.streaming import bonus, cards, payments
from tierline.streaming.feeds import read_source_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

OPTIONS = {
    "extract": {"help": "folder with one NAME.parquet per source table"},
    "landed": {
        "help": "location at which ingest and register-campaign have published the sources"
    },
    "database": {
        "help": "database of the session's catalog that holds the source tables"
    },
    "older": {"help": "folder of the earlier extract"},
    "homes": {
        "type": int,
        "help": "partitions of the landed tables; by default one for ten million rows",
    },
    "buckets": {
        "type": int,
        "help": "buckets of the orders and payments, one task each",
    },
    "state": {"help": "location of the bonus state"},
    "to": {"help": "location at which to publish"},
    "location": {"help": "location at which a job has published"},
    "campaign": {
        "type": lambda text: int(text) if text.isdigit() else text,
        "help": "id or code of the campaign",
    },
    "at": {"type": datetime.fromisoformat, "help": "time of the run or report"},
    "pay-day": {
        "type": datetime.fromisoformat,
        "help": "time at which the close's entries are due and paid",
    },
    "changes": {"help": "location at which the changes command has published"},
    "rewind": {
        "action": "store_true",
        "help": "see the sources as they were at that time",
    },
    "sponsors": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these sponsors",
    },
    "sponsor": {"type": int, "help": "only this sponsor"},
    "changed": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these promoters and their sponsors",
    },
    "old-trackings": {
        "action": "store_true",
        "help": "judge the older release's trackings among the sources",
    },
    "all-columns": {"action": "store_true", "help": "include the technical columns"},
    "year": {
        "type": int,
        "help": "first year of the first halves; by default that of --at",
    },
    "user": {"type": int, "help": "only this user"},
    "code": {"help": "code of the campaign"},
    "name": {"help": "name of the campaign, database, table or query"},
    "start": {"type": datetime.fromisoformat, "help": "first moment of the campaign"},
    "end": {"type": datetime.fromisoformat, "help": "last moment of the campaign"},
    "exclude": {
        "type": int,
        "nargs": "+",
        "default": [],
        "metavar": "PRODUCT",
        "help": "products that never qualify",
    },
    "job": {
        "choices": ["bonus", "renewals", "net-bonuses", "refunds", "takings"],
        "help": "what to keep current",
    },
    "feeds": {
        "help": "folder with one subfolder per feed, named after its table, into which Parquet files arrive"
    },
    "every": {
        "help": "keep running and look for new files at this interval, such as '5 minutes'"
    },
    "lanes": {
        "type": int,
        "help": "tasks that share one order's month in the refund stream; fixed at first start",
    },
    "output": {
        "help": "new folder for the resulting rows; without it the first ones are printed"
    },
    "format": {
        "choices": ["parquet", "orc", "csv", "json"],
        "default": "parquet",
        "help": "format of --output",
    },
}
SOURCE_OPTIONS = {
    "extract": Sources.from_folder,
    "landed": Sources.from_store,
    "database": Sources.from_catalog,
}

_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `OPTIONS`; "sources" requires exactly one of `SOURCE_OPTIONS`."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, required, optional))
        return handler

    return register


@command("extract", "to", optional=["homes"])
def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest an extract into typed tables, and report row counts and orphaned records."""
    return ingest(spark, args.extract, args.to, args.homes)


@command("sources", "name", "buckets")
def _store_in_catalog(spark: SparkSession, args: Arguments) -> None:
    """Copy the sources to a new database in the session catalog, with orders and payments bucketed."""
    store_in_catalog(_sources(spark, args), args.name, args.buckets)


@command("older", "sources", "to")
def _changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the changes since an earlier extract and the sponsors affected by each."""
    return publish_changes(
        Sources.from_folder(spark, args.older), _sources(spark, args), args.to
    ).table(CHANGE_FEED)


@command("sources", "to", "at", "code", "name", "start", "end", optional=["exclude"])
def _register_campaign(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a campaign and its excluded products where absent, and list the configuration."""
    new_campaign = NewCampaign(
        args.code, args.name, args.start, args.end, tuple(args.exclude)
    )
    campaigns.register_campaigns(
        _sources(spark, args), args.to, [new_campaign], args.at
    )
    return campaigns.campaign_configuration(spark, args.to)


@command("sources", "state", "campaign", "at", optional=["sponsors", "rewind"])
def _load(spark: SparkSession, args: Arguments) -> None:
    """Update candidates, trackings, transitions and awards."""
    load(_sources(spark, args), args.state, args.campaign, args.at, args.sponsors)


@command("sources", "state", "campaign", "at", optional=["rewind"])
def _load_changed(spark: SparkSession, args: Arguments) -> None:
    """Run an incremental load for the sponsors whose inputs changed since the last run."""
    load_changed_sponsors(_sources(spark, args), args.state, args.campaign, args.at)


@command("sources", "state", "campaign", "at", "changes")
def _load_touched(spark: SparkSession, args: Arguments) -> None:
    """Run the load for the sponsors affected by a published change feed."""
    affected_sponsors = Snapshot(spark, args.changes).table(AFFECTED_SPONSORS)
    load(_sources(spark, args), args.state, args.campaign, args.at, affected_sponsors)


@command("sources", "state", "at", optional=["campaign", "sponsors", "old-trackings"])
def _generate(spark: SparkSession, args: Arguments) -> None:
    """Generate earned awards from the stored trackings."""
    sources = _sources(spark, args)
    trackings = (
        normalize_old_trackings(sources.stored_trackings)
        if args.old_trackings
        else None
    )
    generate_awards(
        sources, args.state, args.at, args.campaign, args.sponsors, trackings
    )


@command("sources", "state", "to", "campaign", optional=["sponsors"])
def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the stored state against the sources; fail if they differ."""
    result = validate_load(
        _sources(spark, args), args.state, args.to, args.campaign, args.sponsors
    )
    if not result.passed:
        raise TierlineError(
            f"validation failed with {result.findings.count()} finding(s), published at {args.to}"
        )
    return result.summary


@command("sources", "state")
def _check_state(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the stored rows that violate a not-null, allowed-value, uniqueness or foreign-key constraint."""
    return find_state_violations(_sources(spark, args), args.state)


@command("sources", "state", "at", optional=["sponsors"])
def _audit_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """List every award with its supporting evidence."""
    return reports.award_audit(
        _sources(spark, args), args.state, args.at, args.sponsors
    )


@command("sources", "state", "at", optional=["sponsors", "all-columns"])
def _status_screen(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show two participants per tier with their status indicators."""
    screen = reports.StatusScreen(
        _sources(spark, args), args.state, args.at, args.sponsors
    )
    return screen.report(args.all_columns)


@command("sources", "campaign", optional=["sponsors"])
def _drilldown(spark: SparkSession, args: Arguments) -> DataFrame:
    """List sponsors' referred orders with their payments and tiers."""
    return reports.build_sponsor_drilldown(
        _sources(spark, args), args.campaign, args.sponsors
    )


@command("sources", "at", optional=["year", "user"])
def _payouts(spark: SparkSession, args: Arguments) -> DataFrame:
    """List outstanding second-half awards."""
    return SecondHalves(
        _sources(spark, args), args.at.date(), args.year or args.at.year, args.user
    ).payout_list()


@command("sources", "to")
def _attribute(spark: SparkSession, args: Arguments) -> None:
    """Attribute members' card transactions to an order and service, and publish the result."""
    publish_attribution(_sources(spark, args), args.to)


@command("sources", "state", "campaign", "at")
def _post_awards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Post exactly one ledger entry for each stored award."""
    return posting.post_awards(
        _sources(spark, args), args.state, args.campaign, args.at
    )


@command("sources", "to", "at")
def _reverse_cancelled(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reverse the bonuses whose qualifying members have cancelled."""
    return posting.reverse_cancelled(_sources(spark, args), args.to, args.at)


@command("sources", "state", "to")
def _audit_links(spark: SparkSession, args: Arguments) -> None:
    """Check that every award's entry exists in the source ledger; fail if any is missing."""
    audit = posting.audit_links(args.state, _sources(spark, args).ledger, args.to)
    if not audit.passed:
        raise TierlineError(
            f"{audit.broken.count()} award(s) have a broken ledger link, published at {args.to}"
        )


@command("sources", "to", "at", optional=["year"])
def _pay_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Post outstanding second-half awards, and settle each promoter's due entries in one payment."""
    return run_payouts(
        _sources(spark, args), args.to, args.at, args.year or args.at.year
    )


@command("sources", "state", "to", "campaign", "at", "pay-day", optional=["year"])
def _close(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the load, reversal, posting and payout steps, then publish the ledger and payments if all balances reconcile."""
    sources = _sources(spark, args)
    return close_books(
        sources, args.state, args.to, args.campaign, args.at, args.pay_day, args.year
    ).balances


@command("sources", "state", "to", "campaign", "at", optional=["sponsor", "user"])
def _case_file(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh one sponsor or user, and publish their trackings, reports and outstanding second-half awards."""
    if (args.sponsor is None) == (args.user is None):
        raise TierlineError("give either --sponsor or --user")
    case_file = publish_case_file(
        _sources(spark, args),
        args.state,
        args.to,
        args.campaign,
        args.at,
        args.sponsor,
        args.user,
    )
    return case_file.table(CASE_TRACKINGS)


@command("sources", "state", "at")
def _migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Migrate an older release's trackings into empty state, load each of their campaigns, and count the outcomes."""
    return (
        migrate(_sources(spark, args), args.state, args.at)
        .groupBy("promotion_id", "outcome")
        .count()
    )


@command("sources", "to")
def _upgrade_trackings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upgrade an older release's trackings, and list the remaining constraint violations."""
    return upgrade.upgrade_trackings(_sources(spark, args), args.to).table(
        upgrade.VIOLATIONS
    )


@command("sources", "to", optional=["campaign"])
def _rebuild_static(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all trackings under the static-window rule."""
    legacy.rebuild_static_trackings(_sources(spark, args), args.to, args.campaign)


@command("sources", "to", "at", optional=["changed"])
def _legacy_awards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Post first-half awards under the legacy rules."""
    changed_promoters = args.changed and create_id_df(
        spark, "promoter_id", args.changed
    )
    return legacy.post_first_halves(
        _sources(spark, args), args.to, args.at, changed_promoters
    )


@command("sources", "to")
def _legacy_backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the first-half awards that the legacy job would have posted for past sign-ups."""
    return legacy.backfill_first_halves(_sources(spark, args), args.to)


@command("job", "sources", "feeds", "to", optional=["campaign", "every", "lanes"])
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the feeds, resuming from the last checkpoint."""
    if args.job == "bonus" and args.campaign is None:
        raise TierlineError("the bonus stream needs --campaign")
    sources = _sources(spark, args)

    def read_feed(table: str) -> DataFrame:
        return read_source_stream(spark, table, f"{args.feeds}/{table}")

    query_factories = {
        "bonus": lambda: bonus.start_order_payment_stream(
            read_feed("member_orders"),
            read_feed("recurring_payments"),
            sources,
            args.to,
            args.campaign,
            args.every,
        ),
        "renewals": lambda: payments.start_renewal_status_stream(
            read_feed("recurring_payments"), sources.orders, args.to, args.every
        ),
        "net-bonuses": lambda: bonus.start_ledger_stream(
            read_feed("commission_ledger"), sources, args.to, args.every
        ),
        "refunds": lambda: cards.start_refund_matching_stream(
            read_feed("card_transactions"), args.to, args.every, lanes=args.lanes
        ),
        "takings": lambda: cards.start_daily_revenue_stream(
            read_feed("card_transactions"), args.to, args.every
        ),
    }
    query_factories[args.job]().awaitTermination()


@command("location", "name")
def _table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a published table."""
    return Snapshot(spark, args.location).table(args.name)


@command("location")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each table written across multiple runs into a single folder."""
    compact(spark, args.location)


@command("name", "extract")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    queries = discover_queries()
    if args.name not in queries:
        raise TierlineError(
            f"there is no query {args.name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[args.name](spark, args.extract)


def _sources(spark: SparkSession, args: Arguments) -> Sources:
    (sources,) = (
        reader(spark, location)
        for name, reader in SOURCE_OPTIONS.items()
        if (location := getattr(args, name))
    )
    return sources.as_of(args.at) if getattr(args, "rewind", False) else sources


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        output_options = (
            ("output", "format")
            if handler.__annotations__["return"] is DataFrame
            else ()
        )
        for option in (*required, *optional, *output_options):
            if option == "sources":
                group = subparser.add_mutually_exclusive_group(required=True)
                for source_option in SOURCE_OPTIONS:
                    group.add_argument(f"--{source_option}", **OPTIONS[source_option])
            else:
                subparser.add_argument(
                    f"--{option}", required=option in required, **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 on a `TierlineError`, including a failed validation, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(), args)
    except TierlineError as error:
        print(f"tierline: {error}", file=sys.stderr)
        return 1
    if result_df is not None and args.output:
        result_df.write.format(args.format).options(header=True, escape='"').save(
            args.output
        )
    elif result_df is not None:
        result_df.show(truncate=False)
    return 0
