-- The intraday series: one row per bar id, valid bars only, latest delivery
-- per symbol and bar time, numbered by bar time.
WITH d AS (
  SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY bar_id ORDER BY received_at) = 1
), v AS (
  SELECT upper(trim(symbol)) AS symbol, bar_ts, bar_id, open, high, low, close, volume, received_at FROM d
  WHERE upper(trim(symbol)) <> '' AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND low <= least(open, close) AND greatest(open, close) <= high
), w AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY received_at DESC, bar_id DESC) = 1
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS BIGINT) AS idx, bar_ts, bar_id,
       open, high, low, close, volume, close - open AS close_open
FROM w
