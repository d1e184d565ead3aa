"""Warehouse tables derived lazily from the input tables."""

from pyspark.sql import DataFrame

from priceloom.plans import baskets, marts, star
from priceloom.plans.clean import NATIONAL, PRICES, STATES, Feed
from priceloom.sources.tables import Inputs


class DerivedTables(Inputs):
    """Unmaterialized warehouse tables, so filters and column pruning are pushed down to the raw scans."""

    def usable(self, feed: Feed) -> DataFrame:
        """Return a feed's valid rows, including superseded versions."""
        return feed.usable(self.read(feed.dataset_id))

    def clean(self, feed: Feed) -> DataFrame:
        """Return a feed's clean table."""
        return feed.clean(self.read(feed.dataset_id))

    def listed(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose division exists in the `divisions` table."""
        return star.join_division_dimension(df, self.read("divisions")).drop(
            "division_name"
        )

    def readings(self, feed: Feed) -> DataFrame:
        """Return an index feed's clean rows for known divisions."""
        return self.listed(self.clean(feed))

    def inflation(self, feed: Feed) -> DataFrame:
        """Return an index feed's clean rows with their year-over-year change."""
        return marts.with_inflation(self.clean(feed), feed)

    def fact_fuel_price(self) -> DataFrame:
        """Return the fuel price fact table."""
        return star.build_price_facts(self.clean(PRICES))

    def cpi_yoy_national(self) -> DataFrame:
        """Return the national inflation mart."""
        return marts.build_national_inflation(
            self.clean(NATIONAL), self.read("divisions")
        )

    def cpi_yoy_state(self) -> DataFrame:
        """Return the state inflation mart."""
        return marts.build_state_inflation(self.clean(STATES))

    def fuel_monthly(self) -> DataFrame:
        """Return the monthly fuel price mart."""
        return marts.build_monthly_prices(self.clean(PRICES))

    def transport_vs_fuel(self) -> DataFrame:
        """Return the mart comparing transport inflation with fuel prices."""
        return marts.transport_vs_fuel(self.clean(NATIONAL), self.fuel_monthly())

    def baskets(self) -> DataFrame:
        """Return the published baskets of spending shares."""
        return baskets.baskets(self.read("basket_weights"), self.read("divisions"))
