"""Command-line interface: one subcommand per job, with paths as options and settings via ``--set``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from payloom import schemas
from payloom.answers import AnswerLookups
from payloom.functions.titles import STOP_WORDS
from payloom.learning.kmeans import KMeansSettings
from payloom.learning.pay_model import (
    FeatureSettings,
    Featurizer,
    ModelRegistry,
    PayModel,
)
from payloom.learning.recodes import RecodeSettings
from payloom.learning.regressor import Regressor
from payloom.learning.trees import TreeSettings
from payloom.learning.tuning import SearchSettings
from payloom.operators.requests import parse_valid_requests
from payloom.operators.trimming import Limits
from payloom.plans import upkeep
from payloom.plans.all_stages import RunConfig, record_fates, run_all_stages
from payloom.plans.backtest import run_backtest
from payloom.plans.cleaning import (
    load_current_rates,
    run_cleaning,
    run_export_cleaning,
    run_trimming,
)
from payloom.plans.features import run_features
from payloom.plans.quality import run_checks
from payloom.plans.scoring import run_scoring
from payloom.plans.training import run_training
from payloom.session import build_session
from payloom.sources.tables import FileFormat, read_table
from payloom.streaming import requests as request_streams
from payloom.streaming import responses as response_streams
from payloom.streaming.feed import Feed


@dataclass(frozen=True)
class ParsingSettings:
    """Parsing options: whether an unparseable salary fails the job, and the title stop words."""

    strict_amounts: bool = False
    stop_words: tuple[str, ...] = STOP_WORDS


@dataclass(frozen=True)
class Settings:
    """All settings groups. Each field name is the group name accepted by ``--set``."""

    parsing: ParsingSettings = ParsingSettings()
    limits: Limits = Limits()
    recodes: RecodeSettings = RecodeSettings()
    clusters: KMeansSettings = KMeansSettings()
    trees: TreeSettings = TreeSettings()
    search: SearchSettings = SearchSettings()

    @property
    def features(self) -> FeatureSettings:
        """The settings used to build the feature table."""
        return FeatureSettings(self.recodes, self.clusters, self.parsing.stop_words)


def parse_settings(assignments: Sequence[str]) -> Settings:
    """Apply overrides such as ``trees.max_depth=8`` to the default settings."""
    defaults = {group.name: group.default for group in fields(Settings)}
    overrides: dict[str, dict] = {group: {} for group in defaults}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        group, _, name = key.partition(".")
        if group not in defaults or name not in {
            field.name for field in fields(defaults[group])
        }:
            raise ValueError(f"There is no setting '{key}'")
        value = json.loads(raw_value)
        expected_type = type(getattr(defaults[group], name))
        if type(value) is not expected_type and (expected_type, type(value)) not in (
            (float, int),
            (tuple, list),
        ):
            raise ValueError(f"'{key}' takes a value of type {expected_type.__name__}")
        overrides[group][name] = expected_type(value)
    return Settings(
        **{group: replace(defaults[group], **overrides[group]) for group in defaults}
    )


@dataclass(frozen=True)
class Commands:
    """CLI commands. Each public method is a subcommand, and its parameters are the options."""

    spark: SparkSession
    settings: Settings

    def clean(
        self, responses: str, rates: str, output: str, file_format: FileFormat = "csv"
    ) -> None:
        """Clean a responses table and write the converted table."""
        strict = self.settings.parsing.strict_amounts
        run_cleaning(self.spark, responses, rates, output, file_format, strict)

    def clean_exports(
        self,
        exports: str,
        rates: str,
        output: str,
        quarantine: str,
        file_format: FileFormat = "csv",
    ) -> None:
        """Clean tab-separated exports into the converted table and quarantine bad records."""
        strict = self.settings.parsing.strict_amounts
        run_export_cleaning(
            self.spark, exports, rates, output, quarantine, file_format, strict
        )

    def trim(
        self, converted: str, output: str, file_format: FileFormat = "csv"
    ) -> None:
        """Remove pay outliers from a converted table."""
        run_trimming(self.spark, converted, output, self.settings.limits, file_format)

    def check(self, converted: str, trimmed: str, violations: str) -> None:
        """Count data quality violations in the converted and trimmed tables."""
        tables = {"converted": converted, "trimmed": trimmed}
        run_checks(self.spark, tables, violations).show(truncate=False)

    def features(
        self,
        trimmed: str,
        output: str,
        featurizer: str,
        aliases: str | None = None,
        ordinals: str | None = None,
        file_format: FileFormat = "csv",
        elbow: str | None = None,
    ) -> None:
        """Build the feature table and save the fitted recodes and title clusters."""
        lookups = AnswerLookups.read(self.spark, aliases, ordinals)
        settings = self.settings.features
        run_features(
            self.spark,
            trimmed,
            output,
            featurizer,
            lookups,
            settings,
            file_format,
            elbow,
        )

    def train(
        self, features: str, output: str, file_format: FileFormat = "csv"
    ) -> None:
        """Tune, fit and evaluate the regressor on a feature table."""
        tree_settings = self.settings.trees
        search_settings = self.settings.search
        print(
            json.dumps(
                run_training(
                    self.spark,
                    features,
                    output,
                    tree_settings,
                    search_settings,
                    file_format,
                ).metrics
            )
        )

    def publish(self, featurizer: str, regressor: str, models: str) -> None:
        """Publish a saved featurizer and the regressor trained on its output as one model version."""
        model = PayModel(
            Featurizer.load(self.spark, featurizer),
            Regressor.load(self.spark, regressor),
        )
        print(ModelRegistry(self.spark, models).publish(model).path)

    def run_all(
        self,
        responses: str,
        rates: str,
        output: str,
        aliases: str | None = None,
        ordinals: str | None = None,
        file_format: FileFormat = "csv",
    ) -> None:
        """Run the pipeline from responses to a published model, skipping up-to-date stages."""
        config = RunConfig(responses, rates, output, aliases, ordinals, file_format)
        run_all_stages(self.spark, self._configured(config)).show(truncate=False)

    def run_exports(
        self,
        exports: str,
        rates: str,
        output: str,
        aliases: str | None = None,
        ordinals: str | None = None,
        file_format: FileFormat = "csv",
    ) -> None:
        """Run the full pipeline on tab-separated exports and show record counts by outcome."""
        config = RunConfig(exports, rates, output, aliases, ordinals, file_format)
        run_all_stages(self.spark, replace(self._configured(config), from_exports=True))
        record_fates(self.spark, output).groupBy("fate").count().show()

    def backtest(
        self,
        responses: str,
        rates: str,
        output: str,
        cut_off: str,
        aliases: str | None = None,
        ordinals: str | None = None,
    ) -> None:
        """Train on responses before the cutoff date and measure the error for each later month."""
        lookups = AnswerLookups.read(self.spark, aliases, ordinals)
        settings = self.settings
        pipeline_args = lookups, settings.limits, settings.features, settings.trees
        run_backtest(
            self.spark,
            responses,
            rates,
            output,
            date.fromisoformat(cut_off),
            *pipeline_args,
        )

    def score(self, models: str, requests: str, output: str, quarantine: str) -> None:
        """Predict pay for a table of JSON requests with the latest model."""
        run_scoring(self.spark, models, requests, output, quarantine)

    def load_store(self, responses: str, rates: str, store: str) -> None:
        """Load responses into a converted table that supports edits and exchange rate updates."""
        responses_df = read_table(self.spark, responses, schemas.RESPONSES)
        upkeep.ConvertedStore(self.spark, store).load(
            responses_df, load_current_rates(self.spark, rates)
        )

    def merge_edits(self, edits: str, store: str) -> None:
        """Merge a batch of edited and late-arriving responses into the store."""
        edits_df = read_table(self.spark, edits, schemas.EDITS)
        print(
            f"{upkeep.ConvertedStore(self.spark, store).merge(edits_df)} responses changed"
        )

    def reprice(self, rates: str, store: str) -> None:
        """Apply the latest exchange rates to the store."""
        changes_df = upkeep.ConvertedStore(self.spark, store).reprice(
            load_current_rates(self.spark, rates)
        )
        print(f"{changes_df.count()} responses changed")

    def retrain(
        self,
        store: str,
        models: str,
        aliases: str | None = None,
        ordinals: str | None = None,
    ) -> None:
        """Train and publish a model on the store's data, unless the latest model is up to date."""
        version = upkeep.retrain(
            upkeep.ConvertedStore(self.spark, store),
            ModelRegistry(self.spark, models),
            AnswerLookups.read(self.spark, aliases, ordinals),
            self.settings.limits,
            self.settings.features,
            self.settings.trees,
        )
        print(version.path)

    def rescore(self, models: str, requests: str, scores: str) -> None:
        """Update the stored scores using the latest model."""
        valid_df = parse_valid_requests(
            read_table(self.spark, requests, schemas.REQUESTS)
        )
        scored_count = upkeep.ScoreStore(self.spark, scores).rescore(
            valid_df, ModelRegistry(self.spark, models)
        )
        print(f"{scored_count} requests scored")

    def stream_clean(self, feed: Feed, rates: str, output: str) -> None:
        """Clean incoming responses and append them to a converted table."""
        rates_snapshot = load_current_rates(self.spark, rates)
        query = response_streams.start_cleaning(
            self.spark, feed, rates_snapshot, output
        )
        query.awaitTermination()

    def stream_titles(self, feed: Feed, rates: str, output: str) -> None:
        """Continuously update pay statistics per job title."""
        rates_snapshot = load_current_rates(self.spark, rates)
        query = response_streams.start_title_statistics(
            self.spark, feed, rates_snapshot, output
        )
        query.awaitTermination()

    def stream_industries(self, feed: Feed, output: str) -> None:
        """Continuously update the list of the most frequent industries."""
        top_n = self.settings.recodes.industries
        query = response_streams.start_top_industries(self.spark, feed, output, top_n)
        query.awaitTermination()

    def stream_quantiles(self, feed: Feed, rates: str, output: str) -> None:
        """Continuously update the approximate outlier bounds and median pay."""
        rates_snapshot = load_current_rates(self.spark, rates)
        query = response_streams.start_pay_quantiles(
            self.spark, feed, rates_snapshot, output
        )
        query.awaitTermination()

    def stream_scores(
        self, feed: Feed, models: str, output: str, quarantine: str
    ) -> None:
        """Score incoming requests, always using the latest model."""
        query = request_streams.start_scoring(
            self.spark, feed, models, output, quarantine
        )
        query.awaitTermination()

    def stream_traffic(self, feed: Feed, output: str) -> None:
        """Continuously update hourly counts of scoring requests."""
        query = request_streams.start_traffic_counts(self.spark, feed, output)
        query.awaitTermination()

    def _configured(self, config: RunConfig) -> RunConfig:
        return replace(
            config,
            strict_amounts=self.settings.parsing.strict_amounts,
            limits=self.settings.limits,
            features=self.settings.features,
            trees=self.settings.trees,
            search=self.settings.search,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per public method of ``Commands``."""
    parser = argparse.ArgumentParser(
        "payloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            summary = method.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            _add_options(subparser, method)
            subparser.add_argument(
                "--set", action="append", default=[], metavar="GROUP.NAME=VALUE"
            )
            subparser.set_defaults(method=method)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    try:
        settings = parse_settings(options.pop("set"))
    except ValueError as error:
        parser.error(f"--set: {error}")
    if "inbox" in options:
        options["feed"] = Feed(
            **{field.name: options.pop(field.name) for field in fields(Feed)}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("payloom").setLevel(logging.INFO)
    options.pop("method")(Commands(build_session(), settings), **options)


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.annotation is Feed:
            _add_options(parser, Feed)
        elif name != "self":
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                type=int if parameter.annotation is int else str,
                choices=(
                    get_args(FileFormat) if parameter.annotation is FileFormat else None
                ),
            )
