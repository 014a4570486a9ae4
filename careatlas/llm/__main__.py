"""Command-line interface for the corpus operators: ``python -m careatlas.llm JOB --data CORPUS --out FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from careatlas import catalog
from careatlas.llm import queries
from careatlas.session import build_session
from careatlas.storage.paths import join_path
from careatlas.storage.results import store


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply one operator to a corpus folder, and store its result as Parquet under the job's name."""
    jobs = {job.__name__: job for job in queries.JOBS}
    parser = argparse.ArgumentParser(
        "python -m careatlas.llm",
        description=inspect.getdoc(main),
        epilog="\n".join(
            f"{name}\n    {catalog.get_job_description(job)}"
            for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the result and for what the job remembers",
    )
    command = parser.parse_args(arguments)

    job = jobs[command.job]
    job_kwargs = {"out_dir": command.out} if catalog.writes_output(job) else {}
    store(
        job(build_session(), command.data, **job_kwargs),
        join_path(command.out, command.job),
    )


if __name__ == "__main__":
    main()
