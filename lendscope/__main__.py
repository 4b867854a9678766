"""Run one job from the command line, e.g. with spark-submit:

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/lendscope --py-files lendscope.zip \\
        lendscope/__main__.py bureau_features /data/lending [--out /data/features/bureau]

Every ``run_<name>`` function of the plan and stream modules is a job.  The
result is written as Parquet to ``--out`` when given, otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lendscope.plans import ablation, applications, exploratory, features, modelling, profiles, repayment, scoring, screening
from lendscope.session import configure
from lendscope.streaming import rollups

MODULES = (features, exploratory, applications, profiles, repayment, screening, modelling, scoring, ablation, rollups)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            # Functions that also take other arguments serve as parts of jobs.
            if name.startswith("run_") and len(inspect.signature(getattr(module, name)).parameters) == 2:
                found[name[len("run_") :]] = getattr(module, name)
    return found


def main(argv=None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="lendscope", description="Run one lending-analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding the raw lending tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--shared-dir", help="shared folder for stored tables, if spark.checkpoint.dir is not set")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"lendscope-{args.job}"), args.shared_dir).getOrCreate()
    result = known[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
