-- Bookings, open and lost amounts per district and fiscal quarter against the district's own M1 quota.
WITH s AS (
  SELECT left(nullif(trim(coalesce(nullif(trim(s.override_territory_id), ''), s.territory_id)), ''), 18) AS district_id,
         c.fiscal_year, c.fiscal_quarter, d.deal_id,
         CAST(round(d.amount_usd * s.percent * 0.01, 2) AS DECIMAL(20,2)) AS usd,
         CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
              WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
              WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS outcome
  FROM splits s JOIN deals d USING (deal_id) JOIN fiscal_calendar c ON d.close_date = c.date
  WHERE lower(trim(s.split_type)) = 'revenue' AND NOT coalesce(s.deleted, false)
    AND trim(record_type) IN ('Standard', 'Partner Registration')
    AND (trim(transaction_type) IS NULL OR trim(transaction_type) <> 'Renewals')
    AND trim(theater) IS NOT NULL AND trim(theater) <> 'Renewals'
    AND close_date BETWEEN DATE '2021-02-01' AND DATE '2024-02-04'
), g AS (
  SELECT district_id, fiscal_year, fiscal_quarter, sum(usd) FILTER (outcome = 'Won') AS booked, sum(usd) FILTER (outcome = 'Open') AS open_,
         sum(usd) FILTER (outcome = 'Lost') AS lost, count(DISTINCT deal_id) FILTER (outcome = 'Won') AS won_deals
  FROM s GROUP BY ALL
), q AS (
  SELECT territory_id AS district_id, 2000 + CAST(regexp_extract(time_label, 'FY([0-9]{2})', 1) AS INTEGER) AS fiscal_year,
         CAST(substr(trim(time_label), 2, 1) AS INTEGER) AS fiscal_quarter,
         CASE WHEN regexp_matches(regexp_replace(trim(m1_quota), '[$,]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(regexp_replace(trim(m1_quota), '[$,]', '', 'g') AS DECIMAL(20,2)) END AS quota
  FROM territory_export
  WHERE lower(trim(level)) = 'district' AND trim(territory_id) <> '' AND regexp_matches(trim(time_label), '^Q[1-4] FY[0-9]{2}$')
  QUALIFY row_number() OVER (PARTITION BY territory_id, time_label ORDER BY ordinal DESC) = 1
)
SELECT coalesce(g.district_id, q.district_id) AS district_id, coalesce(g.fiscal_year, q.fiscal_year) AS fiscal_year,
       coalesce(g.fiscal_quarter, q.fiscal_quarter) AS fiscal_quarter,
       CAST(coalesce(booked, 0) AS DECIMAL(20,2)) AS booked_usd, CAST(coalesce(open_, 0) AS DECIMAL(20,2)) AS open_usd,
       CAST(coalesce(lost, 0) AS DECIMAL(20,2)) AS lost_usd, coalesce(won_deals, 0) AS won_deals, quota,
       CASE WHEN quota <> 0 THEN CAST(coalesce(booked, 0) AS DOUBLE) / CAST(quota AS DOUBLE) END AS attainment
FROM g FULL JOIN q ON g.district_id = q.district_id AND g.fiscal_year = q.fiscal_year AND g.fiscal_quarter = q.fiscal_quarter
