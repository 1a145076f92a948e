"""Run one job from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from slotcast.jobs import discover_jobs
from slotcast.plans.run import RunContext
from slotcast.session import build_session
from slotcast.settings import Settings, Source
from slotcast.sources.formats import TABLE_FORMATS
from slotcast.sources.schemas import INPUT_SCHEMAS

_CSV_OPTIONS = {
    "tab": ("separator", "\t"),
    "semicolon": ("separator", ";"),
    "pipe": ("separator", "|"),
    "headerless": ("header", False),
}


def _parse_source(text: str) -> tuple[str, Source]:
    table, _, source_spec = text.partition("=")
    format_spec, _, location = source_spec.partition(":")
    kind, *options = format_spec.split("+")
    if table not in INPUT_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=KIND:LOCATION with a table out of {', '.join(INPUT_SCHEMAS)}"
        )
    if not set(options) <= set(_CSV_OPTIONS):
        raise argparse.ArgumentTypeError(
            f"a kind may be followed by +{', +'.join(_CSV_OPTIONS)}"
        )
    return table, Source(
        kind, location, **dict(_CSV_OPTIONS[option] for option in options)
    )


def _parse_tier_override(text: str) -> tuple[tuple[date, str], str]:
    day, team, tier = text.split(":")
    return (date.fromisoformat(day), team), tier


def _parse_utc_offset(text: str) -> timedelta:
    return datetime.strptime(text, "%z").utcoffset()


def _build_parser() -> argparse.ArgumentParser:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="slotcast",
        description="Measure and forecast video ad inventory. See slotcast.Settings for what the options mean.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output-dir", help="root of the output tables; without it nothing is kept"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--redo-days", type=date.fromisoformat, nargs="+", metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--source",
        type=_parse_source,
        action="append",
        default=[],
        metavar="TABLE=KIND:LOCATION",
    )
    parser.add_argument("--report-database")
    parser.add_argument("--home-team")
    parser.add_argument("--utc-offset", type=_parse_utc_offset, metavar="+HH:MM")
    parser.add_argument(
        "--history-start", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--density-baseline-day", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--untypical-days", type=date.fromisoformat, nargs="+", metavar="YYYY-MM-DD"
    )
    parser.add_argument("--peer-tournament")
    parser.add_argument("--control-carrier")
    parser.add_argument("--retention", type=float)
    parser.add_argument("--viewer-uplift", type=float)
    parser.add_argument("--train-on-home-tours", action="store_true")
    parser.add_argument("--tree-counts", type=int, nargs="+")
    parser.add_argument("--tree-depths", type=int, nargs="+")
    parser.add_argument("--learning-rates", type=float, nargs="+")
    parser.add_argument("--landmark-tournament")
    parser.add_argument(
        "--tier",
        type=_parse_tier_override,
        action="append",
        default=[],
        metavar="DATE:TEAM:TIER",
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--poll-interval")
    parser.add_argument(
        "--master", default=None, help="Spark master, if not run through spark-submit"
    )
    parser.add_argument(
        "--save",
        choices=TABLE_FORMATS,
        default=None,
        help="also store the result under results/JOB",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings_kwargs = {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if field.name in args
    }
    settings = Settings(
        **settings_kwargs, sources=dict(args.source), tier_overrides=dict(args.tier)
    )
    if args.save and not settings.output_dir:
        parser.error("--save needs --output-dir")

    spark = build_session(args.master)
    result_df = discover_jobs()[args.job](spark, args.data_dir, settings)
    if args.save:
        result_df = RunContext(spark, args.data_dir, settings).snapshot(
            f"results/{args.job}", result_df, args.save
        )
    if args.show:
        result_df.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
