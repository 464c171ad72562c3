"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from trendmill.sources.results import ResultStore
from trendmill.sources.tables import SCHEMAS, read_table


class MicroBatchStream(ABC):
    """Applies files arriving in an input directory to the tables under ``store_dir``.

    On restart, Spark resumes from its checkpoint and may replay the last micro-batch, so
    :meth:`apply` must be idempotent and independent of batch order.

    Arbitrarily late data is accepted, so no watermark could bound Spark's state store. State is
    therefore kept in Parquet tables rather than on the executors.
    """

    # Name of the input table this job consumes. Its first column defines the arrival order.
    input_table: str

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        self.spark = spark
        self.store = ResultStore(spark, store_dir, f"{self.input_table}-feed")
        self._writer = Lock()

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def prepare(self) -> None:
        """Initialize any stored state required before the first batch. Runs on every start."""

    def overlooked(self, input_dir: str) -> DataFrame | None:
        """Return the rows in ``input_dir`` that Spark's file source will never read, if any."""

    def sweep(self, input_dir: str) -> None:
        """Apply the :meth:`overlooked` rows. Runs on every start; safe to call while streaming."""
        with self._writer:
            if (missed_df := self.overlooked(input_dir)) is not None:
                self.apply(self.complete(missed_df, input_dir))

    def complete(self, batch_df: DataFrame, input_dir: str) -> DataFrame:
        """Enrich a batch with any data that must be looked up on arrival."""
        return batch_df

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the streaming DataFrame of input rows."""
        return reader.schema(SCHEMAS[self.input_table]).parquet(input_dir)

    def deliver(self, rows: DataFrame, input_dir: str) -> None:
        """Append rows of the input table to ``input_dir``."""
        rows.write.mode("append").parquet(input_dir)

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query with a trigger ``interval`` such as "1 minute".

        Without an interval, the query processes all available files and then stops.
        """
        self.prepare()
        self.sweep(input_dir)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with self._writer:
                self.apply(self.complete(batch_df, input_dir))

        # By default, Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.read(reader, input_dir)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.store.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def backfill(self, data_dir: str, n_chunks: int = 3) -> DataFrame:
        """Replay all archived input in arrival order, restarting the query for each chunk."""
        archive_df = read_table(self.spark, data_dir, self.input_table)
        arrival_col = col(archive_df.columns[0])
        input_dir = self.store.path("inbox")
        quantiles = [i / n_chunks for i in range(1, n_chunks + 1)]
        upper_bounds = (
            archive_df.agg(percentile_approx(arrival_col, quantiles)).first()[0] or []
        )
        for upper_bound in sorted(set(upper_bounds[:-1])):
            self.deliver(archive_df.filter(arrival_col <= upper_bound), input_dir)
            self.catch_up(input_dir)
            archive_df = archive_df.filter(arrival_col > upper_bound)
        self.deliver(archive_df, input_dir)
        self.catch_up(input_dir)
        return self.result()
