"""Access sources and models by name as lazy DataFrames."""

from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.catalog import MODELS
from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.functions.dates import to_naive_utc
from tillmark.sources.reader import Source, open_sources


class Warehouse:
    """Lazily resolve sources and models by name, e.g. `warehouse["stg_payments"]`."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        as_of: datetime = DEFAULT_AS_OF,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.sources = open_sources(spark, source)
        self.as_of = to_naive_utc(as_of)
        self.settings = settings
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self.derive(name) if name in MODELS else self.sources.read(name)
            )
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override `name` with `df`, such as a materialized mart or a cleaned feed, for models derived later."""
        self._frames[name] = df

    def derive(self, name: str) -> DataFrame:
        """Build a model from its inputs, even if it has been overridden with a materialized copy."""
        model = MODELS[name]
        self.open_together(model.inputs)
        input_dfs = [self[input_name] for input_name in model.inputs]
        return model.apply(
            input_dfs, spark=self.spark, as_of=self.as_of, settings=self.settings
        )

    def open_together(self, names: Iterable[str]) -> None:
        """Open, in one call, all unread raw tables that the named sources and models depend on."""
        self.sources.open_together(self._unread_sources(names))

    def _unread_sources(self, names: Iterable[str]) -> Iterator[str]:
        for name in names:
            if name not in self._frames:
                yield from (
                    self._unread_sources(MODELS[name].inputs)
                    if name in MODELS
                    else [name]
                )
