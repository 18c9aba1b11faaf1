"""Incremental batch loading of order deliveries."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from fundloom.functions import exact
from fundloom.operators.columns import create_literal_df
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import maybe_having_key
from fundloom.quality.rejects import validate_orders
from fundloom.runtime import (
    run_concurrently,
    disposable_scratch,
    materialize_with_stats,
)
from fundloom.sources import raw
from fundloom.sources.stored import StoredTable

_ORDER_KEY = ["transaction_id"]
_ORDER_SCHEMA = """transaction_id string, investor_id string, amfi_code bigint, transaction_type string,
    transaction_date date, amount double, kyc_status string, state string"""
_LOG_SCHEMA = """batch int, rows_read bigint, rejected_rows bigint, duplicate_rows bigint, inserted_rows bigint,
    inserted_amount double, table_rows bigint"""

# The Bloom filter of batch IDs is broadcast via the driver. One byte per row gives about 5% false positives.
_ROWS_PER_BLOOM_WORD = 8
_MIN_BLOOM_WORDS = 1 << 10
# Caps the filter at 134 MB of word indices and bitmasks.
_MAX_BLOOM_WORDS = 1 << 23


class OrderLedger:
    """An append-only orders table, deduplicated by transaction ID, with a quarantine table and a load log."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.orders = StoredTable(spark, f"{location}/orders", _ORDER_SCHEMA)
        self.quarantine = StoredTable(spark, f"{location}/quarantine")
        self.log = StoredTable(spark, f"{location}/load_log", _LOG_SCHEMA)

    def load(self, transactions: DataFrame, batch: int) -> None:
        """Append new orders from the raw transactions, unless the load log already contains `batch`.

        The log entry is written last and commits the batch. Until then, a retry overwrites this attempt's rows.
        The input is read once. Only the ledger's ID column is scanned, and only IDs that pass the
        batch's Bloom filter are shuffled.
        """
        if batch not in self.log.parts:
            with disposable_scratch(self._spark):
                self._load(transactions, batch)

    def _load(self, transactions: DataFrame, batch: int) -> None:
        observation = Observation()
        validated_df = validate_orders(transactions).withColumn(
            "raw_cells", when(isnotnull("reasons"), col("raw_cells"))
        )
        validated_df = materialize_with_stats(
            validated_df.observe(
                observation,
                count("*").alias("read"),
                count("reasons").alias("rejected"),
            )
        )
        rows_read = observation.get["read"]
        rows_rejected = observation.get["rejected"]
        valid_df = validated_df.filter(isnull("reasons"))
        invalid_df = validated_df.filter(isnotnull("reasons")).select(
            "row_no", *_ORDER_KEY, "reasons", "raw_cells"
        )

        existing_orders = self.orders.read(set(self.orders.parts) - {batch})
        bloom_words = min(
            _MIN_BLOOM_WORDS + rows_read // _ROWS_PER_BLOOM_WORD, _MAX_BLOOM_WORDS
        )
        duplicate_candidates = maybe_having_key(
            existing_orders.select(*_ORDER_KEY), valid_df, _ORDER_KEY, bloom_words
        )
        new_orders = keep_first(valid_df, _ORDER_KEY, ["row_no"]).join(
            duplicate_candidates.hint("merge"), _ORDER_KEY, "left_anti"
        )
        actions = [
            partial(self._insert, new_orders, batch),
            existing_orders.count,
            partial(self.quarantine.append, invalid_df, batch),
        ]
        (rows_inserted, inserted_amount), rows_before, _ = run_concurrently(
            self._spark, actions
        )
        log_entry = (
            batch,
            rows_read,
            rows_rejected,
            rows_read - rows_rejected - rows_inserted,
            rows_inserted,
            inserted_amount,
            rows_before + rows_inserted,
        )
        self.log.append(create_literal_df(self._spark, [log_entry], _LOG_SCHEMA), batch)

    def _insert(self, orders: DataFrame, batch: int) -> tuple[int, float]:
        self.orders.append(orders, batch)
        return self.orders.read([batch]).agg(count("*"), exact.total("amount")).first()


def load_delivery(
    spark: SparkSession, source: str, output: str, batch: int
) -> DataFrame:
    """Load the orders in `source` into an order ledger as one numbered batch.

    Returns the load log. A batch number that is already in the log is skipped.
    """
    ledger = OrderLedger(spark, output)
    ledger.load(raw.read_raw(spark, source, raw.FUND_TRANSACTIONS), batch)
    return ledger.log.read()


def load_orders_by_year(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Backfill an order ledger with one batch per `load_date` year, oldest first.

    Returns the load log. Each year is loaded only once, so use `load_delivery` for later deliveries.
    """
    transactions = raw.read_raw(spark, source, raw.FUND_TRANSACTIONS)
    ledger = OrderLedger(spark, output)
    for (year,) in sorted(
        transactions.select(F.year("load_date")).distinct().collect()
    ):
        # Filter on a date range rather than year() so predicate pushdown can skip row groups.
        ledger.load(
            transactions.filter(
                col("load_date").between(f"{year:04}-01-01", f"{year:04}-12-31")
            ),
            year,
        )
    return ledger.log.read().withColumnRenamed("batch", "load_year")
