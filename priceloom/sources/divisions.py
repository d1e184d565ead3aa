"""Standard spending divisions for deployments without their own division table."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.reshape import create_literal_df

# The overall index and the thirteen COICOP 2018 divisions, with their published names.
STANDARD_DIVISIONS = {
    "overall": "Overall CPI",
    "01": "Food & Beverages",
    "02": "Alcoholic Beverages & Tobacco",
    "03": "Clothing & Footwear",
    "04": "Housing, Water, Electricity, Gas & Other Fuels",
    "05": "Furnishings & Household Maintenance",
    "06": "Health",
    "07": "Transport",
    "08": "Information & Communication",
    "09": "Recreation, Sport & Culture",
    "10": "Education",
    "11": "Restaurant & Accommodation Services",
    "12": "Insurance & Financial Services",
    "13": "Personal Care & Miscellaneous",
}


def standard_divisions(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_DIVISIONS` as a DataFrame with the `divisions` table schema."""
    records = (
        {"division_code": code, "division_name": name}
        for code, name in STANDARD_DIVISIONS.items()
    )
    return create_literal_df(spark, records)
