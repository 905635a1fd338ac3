"""The daily market job: refresh the three cleaned tables, then rebuild the mart from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.names import column, resolve_column_name
from martflow.operators.aggregation import union_by_name
from martflow.operators.dispatch import apply_transform
from martflow.plans import CLEANED_SCHEMA, MART_SCHEMA
from martflow.plans.market import census, outlets, places
from martflow.plans.market.mart import market_datamart
from martflow.plans.refresh import Refresh, Step, TableOutcome
from martflow.session import run_concurrently
from martflow.sources import Source, StageArea, Target
from martflow.sources.manifest import Manifest

MARKET_MANIFEST = Path(__file__).with_name("market_tables.yaml")
MART_STATEMENT = Path(__file__).with_name("statements") / "market_datamart.sql"

CLEANED_PLACES_TABLE = f"{CLEANED_SCHEMA}.favorite_place"
CLEANED_CENSUS_TABLE = f"{CLEANED_SCHEMA}.demografi"
CLEANED_OUTLETS_TABLE = f"{CLEANED_SCHEMA}.data_services"
MART_TABLE = f"{MART_SCHEMA}.market_datamart"

# Extract and transform functions, keyed by source table.
EXTRACTS = {
    "favorite_place": places.busy_places,
    "demografi": census.readable_census,
    "data_services": outlets.tagged_pois,
}
TRANSFORMS = {
    "favorite_place": places.category_totals,
    "demografi": census.ses_by_district,
    "data_services": outlets.with_address,
}

_extract = partial(apply_transform, registry=EXTRACTS, on_unknown="pass")
_transform = partial(apply_transform, registry=TRANSFORMS, on_unknown="fail")


def load_cleaned(source: Source, target: Target, *tables: str) -> list[DataFrame]:
    """Overwrite cleaned market tables directly from the source, without staging, and return the stored tables."""

    def load_table(table: str) -> DataFrame:
        return target.replace(
            _transform(_extract(source.read(table), table), table),
            f"{CLEANED_SCHEMA}.{table}",
        )

    return run_concurrently(
        source.spark, (partial(load_table, table) for table in tables)
    )


def build_mart_from_cleaned(target: Target) -> DataFrame:
    """Build the mart from the cleaned census and outlet tables in ``target``."""
    return market_datamart(
        target.read(CLEANED_CENSUS_TABLE), target.read(CLEANED_OUTLETS_TABLE)
    )


def refresh_market(
    source: Source,
    target: Target,
    staging_area: StageArea,
    manifest: Manifest = MARKET_MANIFEST,
    run_id: str | None = None,
    stop_after: Mapping[str, Step] | None = None,
) -> list[TableOutcome]:
    """Extract, stage, transform and load each manifest table, then rebuild the mart, whose outcome is returned last.

    If a table fails (e.g. it has no market transform), the others still load but the mart is left unchanged. Rerunning
    with the same ``run_id`` resumes the run and skips completed steps.
    """
    refresh = Refresh(target, staging_area, run_id)
    outcomes = refresh.tables(
        source, manifest, CLEANED_SCHEMA, _transform, _extract, stop_after
    )
    return [
        *outcomes,
        refresh.derived_table(
            MART_TABLE, lambda: build_mart_from_cleaned(target), outcomes
        ),
    ]


def control_totals(target: Target) -> DataFrame:
    """Return the row count and main measure total of each refreshed table, for day-over-day reconciliation."""
    popularity = column(
        resolve_column_name(target.read(CLEANED_PLACES_TABLE), places.POPULARITY)
    )
    measures = {
        CLEANED_PLACES_TABLE: F.sum(popularity),
        CLEANED_CENSUS_TABLE: F.sum("Total_SES_A"),
        CLEANED_OUTLETS_TABLE: F.count("poi_name"),
        MART_TABLE: F.sum("total_ses_a"),
    }
    return union_by_name(
        target.read(table).select(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(measure, F.lit(0)).alias("total"),
        )
        for table, measure in measures.items()
    )
