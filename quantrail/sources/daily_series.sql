-- The daily feature series: valid bars (ticker present, day parses, prices and
-- volume present), latest scrape per symbol and day, numbered by day.
WITH v AS (
  SELECT DISTINCT id, upper(trim(symbol)) AS symbol,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(date, '\d{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS bar_date,
    open, close, low, high, volume, scraped_at
  FROM daily_bars
), ok AS (
  SELECT * FROM v
  WHERE symbol IS NOT NULL AND symbol <> '' AND bar_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
    AND low IS NOT NULL AND high IS NOT NULL AND volume IS NOT NULL
), w AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY scraped_at DESC, id DESC) = 1
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS BIGINT) AS idx, bar_date,
       close - open AS close_open, low, high, CAST(volume AS DOUBLE) AS volume
FROM w
