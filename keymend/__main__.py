"""Command line for the jobs, for use with ``spark-submit``.

    spark-submit --py-files keymend.zip keymend/__main__.py precheck --tables /lake/accounts --run-dir /audits/run1
    spark-submit --py-files keymend.zip keymend/__main__.py dry-run  --tables /lake/accounts --run-dir /audits/run1 --database db
    spark-submit --py-files keymend.zip keymend/__main__.py migrate  --run-dir /audits/run1 --database db --prefix mc_
    spark-submit --py-files keymend.zip keymend/__main__.py restore  --database db --prefix mc_

``precheck`` reads ``uuid_mapping``, ``players`` and ``profiles`` from a folder
of Parquet tables, prints the six gates and exits non-zero unless all pass.
``migrate`` repairs the catalog table ``<database>.<prefix>uuid`` with the plan
of the run folder; ``restore`` undoes a publish.  Exit status 0 means success.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keymend.plans import migrate as mg
from keymend.plans import precheck as pc
from keymend.operators import reconcile
from keymend.sources import catalog, lookup_log
from keymend.sources.tables import read_table


def _names(args: argparse.Namespace) -> mg.TableNames:
    qualifier = f"{args.database}." if args.database else ""
    return mg.TableNames.with_prefix(f"{qualifier}{args.prefix}", args.base)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keymend")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("precheck", "dry-run", "migrate", "restore"):
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder with uuid_mapping, players and profiles as Parquet")
        p.add_argument("--run-dir", help="run folder for stages and the plan")
        p.add_argument("--database", default="", help="catalog database of the live table")
        p.add_argument("--prefix", default="", help="table name prefix, joined with no separator")
        p.add_argument("--base", default="uuid", help="base name of the live table")
        p.add_argument(
            "--use-log",
            action="store_true",
            help="answer lookups from api_responses where it holds a usable answer",
        )
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"keymend-{args.command}").getOrCreate()

    if args.command == "precheck":
        profiles = read_table(spark, args.tables, "profiles")
        lookups = {}
        if args.use_log:
            answers = lookup_log.load_lookup_log(read_table(spark, args.tables, "api_responses"))
            lookups = {
                "lookup_uuids": lambda k: lookup_log.lookups_from_log(
                    k, "uuid", answers, lambda rest: reconcile.lookup_by_uuid(rest, profiles)
                ),
                "lookup_names": lambda k: lookup_log.lookups_from_log(
                    k, "name", answers, lambda rest: reconcile.lookup_by_name(rest, profiles)
                ),
            }
        res = pc.precheck(
            spark,
            read_table(spark, args.tables, "uuid_mapping"),
            read_table(spark, args.tables, "players"),
            profiles,
            args.run_dir,
            **lookups,
        )
        for row in res.gates.collect():
            print(f"{row['gate']}\t{row['violations']}\t{'pass' if row['passed'] else 'FAIL'}")
        return 0 if res.passed else 1
    names = _names(args)
    if args.command == "dry-run":
        live = spark.table(names.live) if not args.tables else read_table(spark, args.tables, "uuid_mapping")
        plan = pc.load_plan(spark, args.run_dir)
        if plan is None:
            print("no valid plan in the run folder; run precheck first", file=sys.stderr)
            return 2
        gates = mg.migrate_dry_run(spark, live, plan, names.staging).collect()
        for row in gates:
            print(f"{row['gate']}\t{row['violations']}\t{'pass' if row['passed'] else 'FAIL'}")
        return 0 if all(r["passed"] for r in gates) else 1
    if args.command == "migrate":
        try:
            mg.migrate(spark, names, args.run_dir)
        except (mg.PlanMissing, mg.GateFailed, catalog.PublishError) as e:
            print(str(e), file=sys.stderr)
            return 1
        print(f"published {names.live}; previous table kept as {names.backup}")
        return 0
    try:
        catalog.restore_backup(spark, names.live, names.staging, names.backup)
    except catalog.PublishError as e:
        print(str(e), file=sys.stderr)
        return 1
    print(f"restored {names.live} from {names.backup}; repaired table kept as {names.staging}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
