"""Entry point for running corpus jobs: ``python -m tierscope.llm JOB FOLDER``."""

import argparse

from tierscope.catalog import iter_module_jobs
from tierscope.cli import add_job_subcommands, main
from tierscope.llm import jobs

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        "tierscope.llm", description="Prepare a text corpus for training."
    )
    add_job_subcommands(parser, iter_module_jobs(jobs))
    main(parser=parser)
