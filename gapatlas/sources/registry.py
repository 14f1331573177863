"""The source registry: a manually maintained CSV seed of evidence sources with their licences and approvals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.types import StructType

from gapatlas.errors import QualityError
from gapatlas.sources.seeds import read_seed

REGISTRY_SCHEMA = "source_id string, acquisition_tier string, enabled boolean, licence_required string, approval_ref string"

# Data acquisition tiers, from public filings (A) to vendor scraping (E).
ACQUISITION_TIERS = ("A", "B", "C", "D", "E")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry with its declared schema. Raise on a null or duplicate ID, null enabled flag or invalid tier."""
    registry_df = read_seed(spark, str(path), StructType.fromDDL(REGISTRY_SCHEMA))
    error = (
        when(isnull("source_id"), "no id")
        .when(count("*") > 1, "several rows")
        .when(count("enabled") == 0, "no enabled flag")
        .when(
            count_if(col("acquisition_tier").isin(*ACQUISITION_TIERS)) == 0,
            "no known tier",
        )
    )
    violation = (
        registry_df.groupBy("source_id")
        .agg(error.alias("fault"))
        .filter("fault IS NOT NULL")
        .first()
    )
    if violation:
        raise QualityError(
            f"In {path}, the source {violation.source_id!r} has {violation.fault}."
        )
    return registry_df


def get_source_enabled_flags(registry_df: DataFrame) -> dict[str, bool]:
    """Map each source ID to its enabled flag, in the format expected by ``Settings.source_registry``."""
    return dict(registry_df.select("source_id", "enabled").collect())
