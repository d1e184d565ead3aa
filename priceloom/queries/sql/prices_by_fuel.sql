-- One row per market, date and fuel that has a price.
-- uses: clean_fuel_price
UNPIVOT clean_fuel_price ON ron95_rm AS ron95, ron97_rm AS ron97, diesel_rm AS diesel INTO NAME fuel VALUE price_rm
