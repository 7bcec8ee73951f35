"""Run a corpus job and write its report: `python -m tidemark.llm JOB DATA_DIR REPORT_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tidemark.llm.jobs import JOBS
from tidemark.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tidemark.llm",
        epilog="\n".join(
            f"{name:21}{inspect.getdoc(job)}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data", help="the folder that holds the job's tables")
    parser.add_argument("report", help="a new folder for the job's rows, as Parquet")
    parser.add_argument("--output", help="a new folder for token files or archives")
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    options = {"output": args.output} if args.output else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} writes nothing but its report")
    job(get_session(), args.data, **options).write.parquet(args.report)


if __name__ == "__main__":
    main()
