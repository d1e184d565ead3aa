-- Each price's status after the verdicts, and the latest trusted price up to its date.
-- uses: prices_by_fuel
WITH verdicts AS (
    SELECT DISTINCT ON (market_id, price_date, fuel) market_id, price_date, fuel, verdict
    FROM price_reviews WHERE verdict IN ('genuine', 'corrupt') ORDER BY review_id DESC
), judged AS (
    SELECT market_id, price_date, fuel, price_rm AS delivered_rm,
           CASE WHEN verdict = 'corrupt' THEN 'rejected' WHEN verdict = 'genuine' THEN 'accepted'
                WHEN fuel != 'ron95' AND (price_rm < 1 OR price_rm > 8) THEN 'pending' ELSE 'passed' END AS status
    FROM prices_by_fuel LEFT JOIN verdicts USING (market_id, price_date, fuel)
)
SELECT j.*, t.delivered_rm AS served_rm, t.price_date AS source_date
FROM judged j
ASOF LEFT JOIN (FROM judged WHERE status IN ('accepted', 'passed')) t
    ON t.market_id = j.market_id AND t.fuel = j.fuel AND t.price_date <= j.price_date
