"""Answers of an address resolver, each address asked once.

Resolvers are slow, limited remote services, so answers are stored: a batch
only asks for addresses that no earlier batch asked for. What a resolver
can't answer is stored too, as an answer without a place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.lookup import fits_broadcast
from chorus.session import stored
from chorus.sources.store import BATCH_COLUMN, read_batches, table_exists, write_batches

ANSWERS = "location string, lat double, lon double, code string"

# Makes a resolver, once per task: an address to its latitude, longitude and country code.
ResolverFactory = Callable[[], Callable[[str], tuple[float | None, float | None, str | None] | None]]


class AddressBook:
    """A stored table of answers and the resolver that adds to it.

    At most ``calls`` addresses are asked for at the same time.
    """

    def __init__(self, spark: SparkSession, path: str, resolver_factory: ResolverFactory, calls: int = 8):
        self.spark, self.path = spark, path
        self.resolver_factory, self.calls = resolver_factory, calls

    def answers(self) -> DataFrame:
        """``(location, lat, lon, code, asked_on)``, one row per address asked for."""
        schema = f"{ANSWERS}, asked_on date"
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return read_batches(self.spark, self.path, schema).drop(BATCH_COLUMN)

    def ask(self, locations: DataFrame, batch_id: int | str, asked_on: Column | None = None) -> None:
        """Ask for the ``location`` values that have no answer yet.

        A call that fails gives NULLs and doesn't stop the batch. Answers are
        written in one step; a batch that is repeated after it asks nothing.
        ``asked_on`` is today, unless given.
        """
        new = stored(locations.select("location").where("location IS NOT NULL").distinct()
                     .join(self.answers(), "location", "left_anti"), "new-addresses")
        if new.isEmpty():
            return
        factory = self.resolver_factory

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            resolve = factory()
            for pdf in batches:
                found = [_answer(resolve, address) for address in pdf["location"]]
                yield pd.DataFrame([(a, *f) for a, f in zip(pdf["location"], found)],
                                   columns=["location", "lat", "lon", "code"])

        answered = new.repartition(self.calls).mapInPandas(run, ANSWERS).withColumn(
            "asked_on", F.current_date() if asked_on is None else asked_on)
        # A batch that asks twice gets a part for each time.
        parts = self.answers_of(batch_id)
        write_batches(answered, self.path, f"{batch_id}-{parts}")

    def answers_of(self, batch_id: int | str) -> int:
        """How often a batch has stored answers."""
        if not table_exists(self.spark, self.path):
            return 0
        return read_batches(self.spark, self.path, ANSWERS).where(
            F.col(BATCH_COLUMN).startswith(f"{batch_id}-")).select(BATCH_COLUMN).distinct().count()


def _answer(resolve: Callable, address: str) -> tuple:
    """What the resolver says; nothing when it fails, whatever the reason."""
    try:
        return tuple(resolve(address) or (None, None, None))
    except Exception:
        return None, None, None


def table_resolver(geocodes: DataFrame) -> ResolverFactory:
    """A resolver that knows the addresses of a table, for tables that fit in memory.

    Addresses match exactly; for unknown ones it fails, as a remote one would.
    """
    if not fits_broadcast(geocodes):
        raise ValueError("the table is too large for a resolver in memory; join it instead")
    places = {r["location"]: (r["lat"], r["lon"], r["code"]) for r in geocodes.select("location", "lat", "lon", "code").collect()}
    return lambda: places.__getitem__
