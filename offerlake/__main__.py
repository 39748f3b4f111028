"""Run a job against a table store from the command line or spark-submit.

    spark-submit --py-files offerlake.zip offerlake/__main__.py cycle \
        --store hdfs:///tracker/store --seed hdfs:///tracker/snapshot --as-of 2024-01-30
    python -m offerlake refresh --store /data/store --clicks /in/clicks --conversions /in/conv

``--seed`` starts an empty store from a folder of tables; later runs continue
from the store's latest published version.
"""

from __future__ import annotations

import argparse
import datetime as dt

from offerlake.session import create_session, ensure_checkpoint_dir
from offerlake.sources.store import CYCLE_TABLES, TableStore
from offerlake.sources.tables import table_path


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="offerlake", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=["assign", "links", "fake", "payout", "rank", "cycle", "refresh"])
    p.add_argument("--store", required=True, help="store root, shared by all executors")
    p.add_argument("--seed", help="folder of tables to start an empty store from")
    p.add_argument("--as-of", type=dt.date.fromisoformat, help="day to take clicks from")
    p.add_argument("--clicks", help="folder of click-count files (refresh)")
    p.add_argument("--conversions", help="folder of conversion files (refresh)")
    p.add_argument("--current", help="folder of offers, memberships, links and clicks that others keep "
                                     "changing, taken in before every cycle (refresh)")
    p.add_argument("--max-files", type=int, help="most files of each source in one batch (refresh)")
    p.add_argument("--trigger", default="1 minute", help="refresh processing-time trigger")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = create_session(app_name=f"offerlake-{args.job}")
    ensure_checkpoint_dir(spark)
    from offerlake.plans import assignment, cycle, pricing, ranking, synthetic

    if args.job == "refresh":
        current = {n: table_path(args.current, n) for n in cycle.RELATIONAL} if args.current else None
        store = (cycle.seed_refresh_store(spark, args.seed, args.store) if args.seed
                 else TableStore(spark, args.store))
        cycle.start_refresh(store, args.clicks, args.conversions, args.as_of,
                            processing_time=args.trigger, max_files_per_trigger=args.max_files,
                            current=current).awaitTermination()
        return
    store = TableStore(spark, args.store)
    if args.seed:
        store.seed(args.seed, CYCLE_TABLES)
    jobs = {
        "assign": lambda: assignment.run_assignment(store),
        "links": lambda: assignment.run_system_links(store),
        "fake": lambda: synthetic.run_fake(store, args.as_of),
        "payout": lambda: pricing.run_pricing(store),
        "rank": lambda: ranking.run_ranking(store),
        "cycle": lambda: cycle.run_cycle(store, args.as_of),
    }
    result = jobs[args.job]()
    print(f"{args.job}: published version {store.current_version()}, {result.count()} rows")


if __name__ == "__main__":
    main()
