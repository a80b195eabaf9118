"""DuckDB reference queries that define the expected output of the market jobs."""

_ON_TIME = "epoch_us(received_at) - epoch_us(traded_at) <= 600000000"


def _windows(condition: str) -> str:
    return f"""
    counted AS (
        SELECT DISTINCT * FROM market_ticks WHERE symbol IS NOT NULL AND price > 0 AND volume > 0 AND {condition}
    ),
    windows AS (
        SELECT symbol, window_minutes,
               to_timestamp(epoch_us(traded_at) // 60000000 // window_minutes * window_minutes * 60) AS window_start,
               count(*) AS ticks, sum(volume)::BIGINT AS total_volume, min(price) AS low_price,
               max(price) AS high_price, sum(price * volume) AS turnover, turnover / total_volume AS vwap
        FROM (SELECT *, unnest([1, 5, 15]) AS window_minutes FROM counted) GROUP BY symbol, window_minutes, window_start
    )"""


VWAP_WINDOWS = f"WITH {_windows('true')} SELECT * EXCLUDE (turnover) FROM windows"

VWAP_STREAM = f"WITH {_windows(_ON_TIME)} SELECT * EXCLUDE (low_price, high_price, turnover) FROM windows"

VWAP_CLOSED_WINDOWS = f"""
WITH {_windows(_ON_TIME)}
SELECT * EXCLUDE (window_minutes, turnover) FROM windows
WHERE window_minutes = 1
      AND window_start + INTERVAL 11 MINUTE <= (SELECT max(least(traded_at, received_at)) FROM counted)
"""

PRICE_DEVIATION_ALERTS = f"""
WITH {_windows(_ON_TIME)}
SELECT tick_id, counted.symbol, traded_at, price, vwap AS reference_vwap, price / vwap - 1 AS deviation
FROM counted JOIN windows ON counted.symbol = windows.symbol AND window_minutes = 5
     AND window_start = to_timestamp((epoch_us(traded_at) // 300000000 - 1) * 300)
WHERE abs(price * total_volume - turnover) * 50 > turnover
"""
