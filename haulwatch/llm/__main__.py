"""Run a built-in corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from haulwatch.llm.jobs import JOBS
from haulwatch.session import build_session
from haulwatch.sources.tables import write_parquet
from haulwatch.sources.workspace import released_storage


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="haulwatch.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data", help="the folder to read")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    spark = build_session()
    with released_storage(spark):
        write_parquet(jobs[arguments.job](spark, arguments.data), arguments.output)


if __name__ == "__main__":
    main()
