"""Read access to the marts, either loaded from a warehouse or computed on demand from the inputs."""

from pyspark.sql import DataFrame, SparkSession

from gapatlas.plans.models import MARTS, Models
from gapatlas.settings import Settings
from gapatlas.sources.warehouse import Warehouse

BRIEFINGS_TABLE = "merchant_briefings"

_EMPTY_BRIEFINGS_SCHEMA = (
    "merchant string, country_whitespace_count bigint, grounding_prompt string, narrative string,"
    " model_used string, generated_at timestamp"
)


class StoredMarts:
    """Read-only access to the marts in a warehouse. A missing table raises an error, except for the briefings."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.coverage, self.whitespace, self.ranked_leads = map(warehouse.read, MARTS)
        self.merchants = self.served_coverage = self.coverage
        self.markets = self.whitespace
        self.leads = self.lead_regions = self.ranked_leads

    @property
    def briefings(self) -> DataFrame:
        """The merchant briefings, or an empty DataFrame if none have been written."""
        if self.warehouse.has(BRIEFINGS_TABLE):
            return self.warehouse.read(BRIEFINGS_TABLE)
        return self.warehouse.spark.createDataFrame([], _EMPTY_BRIEFINGS_SCHEMA)

    def together(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the coverage, whitespace and lead marts."""
        return self.coverage, self.whitespace, self.leads

    def stored(self, *extra_tables: str) -> "StoredMarts":
        """Return ``self`` without building ``extra_tables``, because the warehouse is read-only here."""
        return self


class OnDemandMarts:
    """Computes ``StoredMarts`` attributes from the inputs, using the cheapest table with the required columns."""

    def __init__(self, models: Models):
        self._models = models

    @property
    def merchants(self) -> DataFrame:
        """The merchants and sources of the coverage mart."""
        return self._models.inputs["brand_totals"]

    @property
    def served_coverage(self) -> DataFrame:
        """The coverage mart without the metrics derived from country evidence."""
        return self._models.served_coverage

    @property
    def markets(self) -> DataFrame:
        """The markets, regions and sources of the whitespace mart."""
        return self._models.countries.with_region(self._models.published_markets)

    @property
    def whitespace(self) -> DataFrame:
        """The full whitespace mart."""
        return self._models.country_whitespace

    @property
    def lead_regions(self) -> DataFrame:
        """The regions of the lead mart."""
        return self._models.countries.with_region(self._models.franchisee_evidence)

    @property
    def leads(self) -> DataFrame:
        """The lead mart before ranking."""
        return self._models.qualified_leads

    @property
    def ranked_leads(self) -> DataFrame:
        """The full lead mart."""
        return self._models.franchisee_leads

    def together(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the coverage, whitespace and lead marts, materializing their shared dependencies once."""
        self._models.share_market_figures()
        return self._models.merchant_coverage, self.whitespace, self.leads

    def stored(self, *extra_tables: str) -> StoredMarts:
        """Build the marts and any ``extra_tables`` in scratch space."""
        self._models.publish_marts()
        if extra_tables:
            self._models.publish(*extra_tables)
        return StoredMarts(self._models.warehouse)


def open_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, settings: Settings
) -> StoredMarts | OnDemandMarts:
    """Open the marts in ``warehouse_dir`` without reading any inputs, or compute them on demand if it is not set."""
    if warehouse_dir:
        return StoredMarts(Warehouse(spark, warehouse_dir))
    return OnDemandMarts(Models.over(spark, data_dir, settings=settings))
