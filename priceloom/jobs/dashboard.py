"""Read-only dashboard views that query only the marts of a stored warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from priceloom.jobs.warehouse import STATE_RANKING
from priceloom.operators.reshape import explode_records, union_by_name
from priceloom.plans import serving
from priceloom.rules import MARKET
from priceloom.storage.tables import Version


def _build_panels(
    warehouse: Version,
    market_id: int | None,
    division_names: Sequence[str] | None,
    from_year: int,
) -> dict[str, DataFrame]:
    market_filter = lit(True) if market_id is None else F.col(MARKET) == market_id
    national, ranking, prices = (
        warehouse.read(name).filter(market_filter)
        for name in ("marts.cpi_yoy_national", STATE_RANKING, "marts.fact_fuel_price")
    )
    return {
        "kpi": serving.compute_kpis(national, prices),
        "options": serving.build_division_options(national),
        "history": serving.get_division_history(national, division_names, from_year),
        "states": serving.filter_current_ranking(ranking),
        "prices": serving.unpivot_price_history(prices),
    }


def market_dashboard(
    warehouse: Version,
    market_id: int,
    division_names: Sequence[str] | None = None,
    from_year: int = serving.DEFAULT_FROM_YEAR,
) -> dict[str, DataFrame]:
    """Return one market's views by name, each sorted for display. The market filter is pushed down to every scan."""
    panels = _build_panels(warehouse, market_id, division_names, from_year)
    return {
        "tiles": serving.format_kpi_tiles(panels["kpi"]),
        "division_options": panels["options"].orderBy("position"),
        "history": panels["history"].orderBy("month_date", "division_code"),
        "states": panels["states"].orderBy("position"),
        "pump_prices": panels["prices"].orderBy("date_key", "fuel"),
    }


def dashboard_points(
    warehouse: Version,
    market_id: int | None = None,
    division_names: Sequence[str] | None = None,
    from_year: int = serving.DEFAULT_FROM_YEAR,
) -> DataFrame:
    """Return all five panels for one or all markets, with one unformatted row per data point."""
    panels = _build_panels(warehouse, market_id, division_names, from_year)
    col = F.col
    kpi_specs = [
        (name, "latest_month", f"{name}_yoy_pct") for name in serving.KEY_DIVISIONS
    ]
    kpi_specs.append(("ron97", "price_date", "ron97_rm"))
    division_cols = {"item": col("division_code"), "label": col("division_name")}
    inflation_cols = {"as_of": col("month_date"), "value": col("yoy_pct")}
    points = {
        "kpi": [
            {"item": name, "as_of": col(date_col), "value": col(value_col)}
            for name, date_col, value_col in kpi_specs
        ],
        "options": [
            {
                **division_cols,
                "value": col("max_year").cast("double"),
                "position": col("position"),
            }
        ],
        "history": [{**division_cols, **inflation_cols}],
        "states": [
            {"item": col("state_name"), **inflation_cols, "position": col("position")}
        ],
        "prices": [{"item": col("fuel"), "as_of": col("date_key"), "value": col("rm")}],
    }
    points_df = union_by_name(
        panels[name].select(
            MARKET, lit(name).alias("panel"), explode_records(points[name])
        )
        for name in panels
    )
    return points_df.select(
        MARKET, "panel", "item", "as_of", "value", "label", "position"
    )
