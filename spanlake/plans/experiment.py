"""The trigram experiment as a command: read one corpus variant, extract trigram spans, count them.

Usage::

    python -m spanlake.plans.experiment <data_dir> <test> <split> <isOneSentence> [--text]

(on a cluster, ship the package with ``--py-files`` and call :func:`main` from
the submitted script).

``data_dir`` holds ``corpus_files.parquet``; the chosen variant's lines are read
as plain text into one declared string column (header lines included), named
``articles`` for SQL, and ``SELECT explode(RGX(text)) FROM articles`` is counted.
Preparation (planning the scan, registering the view and the function) and the
run are timed separately.  When ``data_dir`` is a folder of plain text files
instead, pass ``--text`` and the files under ``<data_dir>/<test>/<split>/`` are read.
"""

from __future__ import annotations

import sys
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.patterns import TRIGRAM_PATTERN
from spanlake.operators import extract
from spanlake.sources import corpus

USAGE = "arguments: <data_dir> <test> <split> <isOneSentence> [--text]"


@dataclass(frozen=True)
class ExperimentReport:
    """What one run of the experiment did and how long it took."""

    test: str
    split: str
    one_sentence: bool
    input_path: str
    span_count: int
    prepare_seconds: float
    run_seconds: float

    def render(self) -> str:
        return (
            f"variant: {self.test}/{self.split}\n"
            f"split: {self.split == 'split'}\n"
            f"isOneSentence: {self.one_sentence}\n"
            f"Input: {self.input_path}\n"
            f"results set size: {self.span_count}\n"
            f"prepare: {self.prepare_seconds:.3f} sec\n"
            f"run: {self.run_seconds:.3f} sec\n"
            f"total: {self.prepare_seconds + self.run_seconds:.3f} sec\n"
        )


def parse_arguments(args: list[str]) -> tuple[str, str, str, bool, bool]:
    """(data_dir, test, split, one_sentence, from_text_files); a wrong argument count is an error."""
    from_text = "--text" in args
    positional = [a for a in args if a != "--text"]
    if len(positional) != 4:
        raise ValueError(f"four arguments are expected but {len(positional)} were passed; {USAGE}")
    data_dir, test, split, flag = positional
    if flag.lower() not in ("true", "false"):
        raise ValueError(f"isOneSentence must be true or false, not {flag!r}")
    return data_dir, test, split, flag.lower() == "true", from_text


def variant_lines(spark: SparkSession, data_dir: str, test: str, split: str, from_text: bool) -> tuple[DataFrame, str]:
    """The chosen variant's lines as one ``text`` column, and the path they come from."""
    if from_text:
        path = f"{data_dir}/{test}/{split}"
        return corpus.read_text_lines(spark, path), path
    files = corpus.read_corpus_files(spark, f"{data_dir}/corpus_files.parquet")
    lines = corpus.scan_corpus_variant(files, test, split).select(F.col("text"))
    return lines, f"{data_dir}/corpus_files.parquet[bench/{test}/{split}]"


def run_experiment(spark: SparkSession, args: list[str]) -> ExperimentReport:
    """Prepare and run the experiment for the given command-line arguments."""
    data_dir, test, split, one_sentence, from_text = parse_arguments(args)
    started = time.perf_counter()
    lines, path = variant_lines(spark, data_dir, test, split, from_text)
    extract.register_corpus_view(lines, "articles")
    extract.register_span_function(spark, "RGX", TRIGRAM_PATTERN)
    results = spark.sql("SELECT explode(RGX(text)) FROM articles")
    prepared = time.perf_counter()
    count = results.count()
    finished = time.perf_counter()
    return ExperimentReport(test, split, one_sentence, path, count, prepared - started, finished - prepared)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    try:
        parse_arguments(args)
    except ValueError as exc:
        print(exc, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("trigram-experiment").getOrCreate()
    try:
        print(run_experiment(spark, args).render())
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
