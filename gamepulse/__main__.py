"""Command line: ``python -m gamepulse <command> ...``.

  report NAME --tables DIR [--name A ...] [--genre X ...] [--k N] [--tz ZONE]
         [--out PATH] [--show N]
      run one job of ``gamepulse.jobs`` over a tables folder, with the
      selections the job takes; write it as Parquet to a new PATH, or print
      its first N rows
  ingest --landing DIR --warehouse DIR
      load every landed answer under DIR/responses.parquet (safe to repeat)
  replay --landing DIR --warehouse DIR [--runs-per-batch N]
      apply landed runs in run order, resuming after the last applied run
  poll --watchlist CSV --warehouse DIR --count-url URL --details-url URL --calls N
       [--api-key KEY]
      one scheduled run: ask both APIs about every watched game, with N calls
      open at once, land the answers in DIR/responses.parquet and ingest them; the key may also
      stand in the environment variable STORE_API_KEY
  stream --landing DIR --warehouse DIR --checkpoint DIR [--every "1 hour"]
      keep ingesting newly landed files; without --every, catch up and stop

Ingest commands keep scratch files in ``spark.checkpoint.dir``; pass
``--checkpoint-dir`` when the session does not set it.
"""

from __future__ import annotations

import argparse
import inspect
import os

from gamepulse import jobs
from gamepulse.plans import ingest
from gamepulse.session import build_session, checkpoint_root, CHECKPOINT_CONF
from gamepulse.sources import fetch, tables, watchlist
from gamepulse.streaming import ingest_stream


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None, transport: fetch.Transport | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gamepulse")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report")
    rep.add_argument("name", choices=_job_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--name", action="append", dest="names", help="a game name to keep; repeatable")
    rep.add_argument("--genre", action="append", dest="genres", help="a genre to keep; repeatable")
    rep.add_argument("--k", type=int)
    rep.add_argument("--tz")
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)

    for name in ("ingest", "replay", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--warehouse", required=True)
        if name == "replay":
            p.add_argument("--runs-per-batch", type=int, default=None)
        if name == "stream":
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--every", default=None)

    poll = sub.add_parser("poll", help="ask both APIs about every watched game, then store the answers")
    poll.add_argument("--watchlist", required=True, help="CSV file with the app ids")
    poll.add_argument("--warehouse", required=True)
    poll.add_argument("--count-url", default="")
    poll.add_argument("--details-url", default="")
    poll.add_argument("--calls", type=int, required=True, help="calls open at once")
    poll.add_argument("--api-key", default=os.environ.get("STORE_API_KEY"))

    args = parser.parse_args(argv)
    extra = {CHECKPOINT_CONF: args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, extra=extra)

    if args.command == "report":
        fn = getattr(jobs, args.name)
        accepted = inspect.signature(fn).parameters
        given = {
            "names": args.names,
            "genres": args.genres,
            "k": args.k,
            "tz": args.tz,
        }
        params = {key: value for key, value in given.items() if value is not None}
        unknown = [key for key in params if key not in accepted]
        if unknown:
            parser.error(f"{args.name} takes no {', '.join(unknown)}")
        df = fn(spark, args.tables, **params)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return

    checkpoint_root(spark)
    if args.command == "ingest":
        landed = tables.read_table(spark, args.landing, "responses")
        print(ingest.apply_batch(spark, ingest.conform_responses(landed), args.warehouse, report=True))
    elif args.command == "poll":
        ids = watchlist.watchlist_scan(watchlist.read_watchlist_csv(spark, args.watchlist))
        api = transport or fetch.HttpTransport(args.count_url, args.details_url, api_key=args.api_key)
        landed = fetch.poll_watchlist(spark, ids, args.warehouse, api, args.calls)
        ingest.hourly_ingest(spark, landed, args.warehouse)
    elif args.command == "replay":
        landed = tables.read_table(spark, args.landing, "responses")
        ingest.ingest_runs_in_sequence(spark, landed, args.warehouse, args.runs_per_batch)
    else:
        stream = ingest_stream.read_responses_stream(spark, tables.table_path(args.landing, "responses"))
        trigger = {"processingTime": args.every} if args.every else ingest_stream.CATCH_UP
        query = ingest_stream.stream_ingest(
            spark, stream, args.warehouse, args.checkpoint, trigger=trigger, await_end=False
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
