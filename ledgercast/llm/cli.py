"""CLI for the corpus operators. Each command reads Parquet and writes a new directory, so they chain in any order."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import LedgercastError
from ledgercast.llm.chat import format_chats, turns_to_events
from ledgercast.llm.corpus import write
from ledgercast.llm.decontamination import drop_contaminated
from ledgercast.llm.extraction import extract_main_text
from ledgercast.llm.language_model import LanguageModel, train_language_model
from ledgercast.llm.lexicon import Lexicon
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.near_duplicates import drop_near_duplicates
from ledgercast.llm.packing import BinSettings, pack_documents, build_packed_sequences
from ledgercast.llm.quality import apply_policy, evaluate_quality_rules
from ledgercast.llm.sketches import SimilaritySettings
from ledgercast.llm.substrings import MIN_WORDS, drop_repeats
from ledgercast.llm.tokens import load_tokenizer
from ledgercast.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_lexicon,
    load_lexicon,
    save_lexicon,
)
from ledgercast.session import get_session

logger = logging.getLogger(__name__)


class Commands:
    """Each public method is a subcommand, with its docstring as help. Returned DataFrames are written to ``output``."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.rows = spark.read.parquet(args.input)

    def extract(self) -> DataFrame:
        """Extract the main text of each web page as a document."""
        return extract_main_text(self.rows).withColumnRenamed("page_id", "doc_id")

    def format_chats(self) -> DataFrame:
        """Apply the chat template to an event log or a table of turns."""
        return format_chats(
            turns_to_events(self.rows) if self.args.turns else self.rows
        )

    def judge_quality(self) -> DataFrame:
        """Report each document's quality metrics, failed rules and verdict."""
        return apply_policy(evaluate_quality_rules(self.rows))

    def scan_licenses(self) -> DataFrame:
        """Report each document's license labels and their positions."""
        return scan_licenses(self.rows)

    def fit_lexicon(self) -> None:
        """Fit a toxicity lexicon to labelled documents."""
        save_lexicon(
            self.spark,
            fit_lexicon(self.rows, self.spark.read.parquet(self.args.labels)),
            self.args.output,
        )

    def drop_toxic(self) -> DataFrame:
        """Filter out toxic documents."""
        lexicon = (
            load_lexicon(self.spark, self.args.lexicon)
            if self.args.lexicon
            else Lexicon()
        )
        return drop_toxic(self.rows, lexicon, self.args.threshold)

    def drop_near_duplicates(self) -> DataFrame:
        """Keep one document per cluster of near duplicates."""
        return drop_near_duplicates(
            self.rows, SimilaritySettings(self.args.shingle_words, self.args.percent)
        )

    def drop_repeats(self) -> DataFrame:
        """Remove passages that duplicate earlier text in the corpus."""
        return drop_repeats(self.rows, self.args.min_words)

    def drop_contaminated(self) -> DataFrame:
        """Filter out documents contaminated by a benchmark."""
        return drop_contaminated(
            self.rows, self.spark.read.parquet(self.args.benchmark)
        )

    def train_model(self) -> None:
        """Train a language model on the documents."""
        train_language_model(self.rows).save(self.args.output)

    def score(self) -> DataFrame:
        """Compute each document's log10 probability under a trained model."""
        return LanguageModel.load(self.spark, self.args.model).score(self.rows)

    def pack(self) -> DataFrame:
        """Pack the documents into token sequences."""
        tokenizer = load_tokenizer(self.args.vocabulary)
        bin_settings = BinSettings(tuple(self.args.lengths))
        return build_packed_sequences(
            self.rows, pack_documents(self.rows, tokenizer, bin_settings), tokenizer
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ledgercast.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, command in vars(Commands).items():
        if not name.startswith("_"):
            commands[name] = subparsers.add_parser(
                name.replace("_", "-"), help=command.__doc__
            )
            commands[name].set_defaults(command=command)
            commands[name].add_argument("input", help="a Parquet file or folder")
            commands[name].add_argument(
                "output", help="a folder; nothing in it is ever overwritten"
            )

    commands["format_chats"].add_argument(
        "--turns", action="store_true", help="the input holds finished turns"
    )
    commands["fit_lexicon"].add_argument(
        "--labels", required=True, help="Parquet with doc_id and toxic"
    )
    commands["drop_toxic"].add_argument(
        "--lexicon", help="the output of fit-lexicon; by default, English terms"
    )
    commands["drop_toxic"].add_argument("--threshold", type=float, default=THRESHOLD)
    commands["drop_near_duplicates"].add_argument(
        "--shingle-words", type=int, default=SimilaritySettings.shingle_words
    )
    commands["drop_near_duplicates"].add_argument(
        "--percent", type=int, default=SimilaritySettings.percent
    )
    commands["drop_repeats"].add_argument("--min-words", type=int, default=MIN_WORDS)
    commands["drop_contaminated"].add_argument(
        "--benchmark", required=True, help="Parquet with item_id and text"
    )
    commands["score"].add_argument(
        "--model", required=True, help="the output of train-model"
    )
    commands["pack"].add_argument(
        "--vocabulary", help="a .tiktoken file; by default, the one in TOKENIZER_DIR"
    )
    commands["pack"].add_argument(
        "--lengths", type=int, nargs="+", default=BinSettings.lengths
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        result = args.command(
            Commands(SparkSession.getActiveSession() or get_session(), args)
        )
        if result is not None:
            write(result, args.output)
    except (LedgercastError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0
