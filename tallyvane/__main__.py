"""Run one job from the command line: ``python -m tallyvane JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyvane.plans import (
    colocated_feed,
    embeddings,
    epidemic,
    evaluation,
    experiments,
    feed,
    lexicon,
    like_models,
    property_sales,
    rankers,
    serving,
    subwords,
    target_statistics,
    tfidf,
    training_data,
)
from tallyvane.streaming import epidemic as epidemic_streams
from tallyvane.streaming import feed as feed_streams

JOB_MODULES = [
    property_sales,
    epidemic,
    feed,
    colocated_feed,
    tfidf,
    lexicon,
    subwords,
    embeddings,
    training_data,
    target_statistics,
    like_models,
    rankers,
    serving,
    evaluation,
    experiments,
    epidemic_streams,
    feed_streams,
]


def find_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return functions whose first parameters are ``spark`` and ``input_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = find_jobs(modules)
    parser = argparse.ArgumentParser(
        prog="tallyvane",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n" + "\n".join(f"  {name}" for name in sorted(jobs)),
    )
    parser.add_argument("job", choices=sorted(jobs), metavar="job")
    parser.add_argument("input_dir", help="folder that holds the input tables")
    parser.add_argument("output_dir", help="folder to write the job's tables under")
    parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="further parameters as a JSON object",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyvane").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tallyvane {args.job}").getOrCreate()

    job = jobs[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, args.input_dir, args.output_dir, **args.options).show()
    else:
        result_df = job(spark, args.input_dir, **args.options)
        result_df.write.mode("overwrite").parquet(f"{args.output_dir}/{args.job}")


if __name__ == "__main__":
    main()
