"""The whole run as one job: raw messages in, current metrics out.

Each micro-batch goes through four stores under one folder: ``addresses``
(the resolver's answers), ``posts``, ``rejects`` and ``metrics``. Every store
replaces what a batch wrote before, and the batch is only done when all have
been written. So a job that stops anywhere repeats the batch and ends up with
the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.reactions import POST_COLUMNS
from chorus.operators.sentiment import ClassifierFactory
from chorus.plans.ingest import Lookups
from chorus.schemas import POSTS_DDL, REJECTS_DDL
from chorus.sources.store import BATCH_COLUMN, read_batches
from chorus.streaming.addresses import AddressBook, ResolverFactory
from chorus.streaming.jobs import MetricsStore, _run, ingest_batch


class DiscussionMonitor:
    """Keeps reactions, rejects and metrics of a message stream.

    ``classifier_factory`` makes the classifier that scores texts and
    ``resolver_factory`` the address resolver, each once per task. Without
    them, texts are scored by the lexicon and addresses are looked up in the
    table of known answers.
    """

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups,
                 classifier_factory: ClassifierFactory | None = None, resolver_factory: ResolverFactory | None = None):
        self.spark, self.lookups, self.classifier_factory = spark, lookups, classifier_factory
        self.posts_path, self.rejects_path = f"{root}/posts", f"{root}/rejects"
        self.addresses = AddressBook(spark, f"{root}/addresses", resolver_factory) if resolver_factory else None
        self.store = MetricsStore(spark, f"{root}/metrics")

    def apply(self, messages: DataFrame, number: int) -> None:
        """Take in a batch of messages; batches are numbered without gaps."""
        ingest_batch(messages, number, self.lookups, self.posts_path, self.rejects_path,
                     classifier_factory=self.classifier_factory, addresses=self.addresses)
        new = read_batches(self.spark, self.posts_path, POSTS_DDL).where(F.col(BATCH_COLUMN) == str(number))
        self.store.apply(new.select(*POST_COLUMNS), number)

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = False):
        """Run over a stream of messages, from where ``checkpoint`` ends."""
        return _run(messages, self.apply, checkpoint, available_now)

    def metrics(self) -> DataFrame:
        """The metrics of all messages so far, one row per discussed post."""
        return self.store.metrics()

    def rejects(self) -> DataFrame:
        """Messages that were not stored, with the reason."""
        return read_batches(self.spark, self.rejects_path, REJECTS_DDL).drop(BATCH_COLUMN)
