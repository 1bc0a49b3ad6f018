"""Run text jobs on a directory of input tables and write each result under ``results/`` in the output directory."""

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfcast.llm import jobs
from shelfcast.llm.rows import SESSION_SETTINGS
from shelfcast.scratch import scratch_scope
from shelfcast.session import build_session
from shelfcast.sources.tables import Outputs

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if "data_dir" in inspect.signature(job).parameters
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm", description=__doc__
    )
    parser.add_argument("names", nargs="+", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results, archives, records and the count cache",
    )
    parser.add_argument(
        "--tokenizer",
        help="a .json or .model file; by default the usual one in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--other-tokenizer",
        help="the tokenizer that token_alignment aligns the first one with",
    )
    parser.add_argument(
        "--block-list",
        help="text files of further domains and addresses for url_verdicts to block",
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(SESSION_SETTINGS)
    available_kwargs = {
        "output_dir": options.output,
        "tokenizer_path": options.tokenizer,
        "other_tokenizer_path": options.other_tokenizer,
        "block_list": options.block_list,
    }
    for name in options.names:
        job_kwargs = {
            key: value
            for key, value in available_kwargs.items()
            if key in inspect.signature(JOBS[name]).parameters
        }
        with scratch_scope(spark):
            Outputs(spark, options.output).store(
                f"results/{name}", JOBS[name](spark, options.input, **job_kwargs)
            ).show()


if __name__ == "__main__":
    main()
