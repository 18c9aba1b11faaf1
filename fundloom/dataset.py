"""Access to a folder of landed tables as raw, cleaned or star schema DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fundloom import cleaning
from fundloom.runtime import run_concurrently
from fundloom.sources import documents, raw
from fundloom.warehouse import star


class FundData:
    """Lazy views of the tables in `folder`. Each table is resolved on first access.

    `date_formats` overrides the default date formats for `nav_history` or `fund_transactions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date_formats: Mapping[str, Sequence[str]] | None = None,
    ):
        self._date_formats = {
            table: (date_formats or {}).get(table.name)
            for table in cleaning.DATE_COLUMNS
        }
        self.spark = spark
        self.folder = folder
        self._raw: dict[raw.RawTable, DataFrame] = {}

    def read(self, table: raw.RawTable) -> DataFrame:
        """Read a raw table with its declared schema."""
        if table not in self._raw:
            raw_df = raw.read_raw(self.spark, self.folder, table)
            self._raw[table] = cleaning.normalize_dates(
                raw_df, table, self._date_formats.get(table)
            )
        return self._raw[table]

    def require(self, tables: Iterable[raw.RawTable]) -> None:
        """Fail fast if a table or one of its required columns is missing."""
        run_concurrently(self.spark, [partial(self.read, table) for table in tables])

    def clean(self, table: raw.RawTable) -> DataFrame:
        """Return the cleaned rows of one of the ten file-based tables."""
        return cleaning.CLEANERS[table](self.read(table))

    @cached_property
    def funds(self) -> DataFrame:
        """The cleaned fund master."""
        return self.clean(raw.FUND_MASTER)

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned orders."""
        return self.clean(raw.FUND_TRANSACTIONS)

    @cached_property
    def prices(self) -> DataFrame:
        """The observed prices, as `amfi_code`, `date` and `nav`."""
        return cleaning.drop_landing_columns(
            cleaning.observed_prices(self.read(raw.NAV_HISTORY))
        )

    @cached_property
    def price_documents(self) -> DataFrame:
        """The latest price document for each fund."""
        return documents.latest_documents(
            documents.parse_price_responses(self.read(raw.API_RESPONSES))
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        """The entries of the scheme list."""
        return documents.scheme_catalogue(
            documents.parse_list_responses(self.read(raw.API_RESPONSES))
        )

    def star_source(self, table: raw.RawTable) -> DataFrame:
        """Return a cleaned source table for the star schema. Prices omit their unused text columns."""
        return (
            cleaning.forward_fill_prices(self.prices)
            if table is raw.NAV_HISTORY
            else self.clean(table)
        )

    def star_candidates(self, table: star.StarTable) -> DataFrame:
        """Return the candidate rows for a star schema table, before constraint checks."""
        if table is star.DIM_DATE:
            return star.date_rows(self.prices, self.orders, self.clean(raw.HOUSE_AUM))
        return table.shape(*map(self.star_source, table.sources))

    def star_rows(self, table: star.StarTable, check_funds: bool = True) -> DataFrame:
        """Return the rows a load would write, without assigning surrogate keys or writing them.

        Callers that already inner-join the result to the funds can skip a join with `check_funds=False`.
        """
        dimensions = {star.DIM_FUND.name: self.funds} if check_funds else {}
        return table.constraints.admissible(self.star_candidates(table), dimensions)
