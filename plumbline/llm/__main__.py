"""Run a corpus job from the command line: `python -m plumbline.llm JOB --data DIR`."""

import argparse
from collections.abc import Sequence

from plumbline.cli import run_job
from plumbline.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the corpus jobs."""
    parser = argparse.ArgumentParser(
        "plumbline.llm", description="Prepare a training corpus."
    )
    run_job(parser, {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
