"""Encoded historical training and validation data shared by all learned models."""

from functools import cached_property

from pyspark.sql import DataFrame

from gatehold.functions.delays import LONG_DELAY_MINUTES
from gatehold.operators.census import FlightProfile
from gatehold.operators.codebook import CodeBook
from gatehold.operators.features import (
    build_raw_features,
    with_feature_array,
    with_labels,
)
from gatehold.operators.holdout import Holdout
from gatehold.operators.sampling import Sample, undersample
from gatehold.runtime import spread
from gatehold.schemas import FLIGHT

_MATRIX_COLUMNS = ("role", *FLIGHT.names, "delay", "log_label", "is_long", "features")


class TrainingSet:
    """Labelled, dated flights with their features; the latest day is held out for validation.

    The constructor scans the flights once to fit the codebook and compute daily statistics. The
    DataFrames are evaluated lazily.
    """

    def __init__(
        self,
        departures: DataFrame,
        weather: DataFrame,
        long_delay: int = LONG_DELAY_MINUTES,
    ):
        profile = FlightProfile(departures, weather, long_delay)
        self.codebook = CodeBook.fit(profile.values())
        self.days = profile.days()
        self.holdout = Holdout(departures, weather, self.days)
        self._long_delay = long_delay
        self.validation_day = self.holdout.day

    @cached_property
    def readable_train(self) -> DataFrame:
        flights, weather = self.holdout.train
        return self._readable(spread(flights), weather)

    @cached_property
    def readable_validation(self) -> DataFrame:
        return self._readable(*self.holdout.validation)

    @cached_property
    def train(self) -> DataFrame:
        return self._encoded(self.readable_train)

    @cached_property
    def validation(self) -> DataFrame:
        return self._encoded(self.readable_validation)

    @cached_property
    def matrix(self) -> DataFrame:
        """Encoded training and validation rows, computed in a single pass."""
        return self._encoded(
            self._readable(spread(self.holdout.flights), self.holdout.weather)
        )

    def balanced_sample(self) -> Sample:
        """Return all long-delay training rows and an equal number of the earliest other rows."""
        sampled_df, population = undersample(
            self._readable(*self.holdout.train), self.days[:-1]
        )
        return Sample(self._encoded(sampled_df), population)

    def _readable(self, flights: DataFrame, weather: DataFrame) -> DataFrame:
        raw_features = build_raw_features(flights, weather)
        return with_labels(raw_features, self.validation_day, self._long_delay)

    def _encoded(self, raw_features: DataFrame) -> DataFrame:
        return with_feature_array(raw_features, self.codebook).select(*_MATRIX_COLUMNS)
