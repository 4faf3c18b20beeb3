-- requires: daily_stock_summary
SELECT ticker, date, 'suite_not_null' AS rule, 'open' AS column_name FROM daily_stock_summary WHERE open IS NULL
UNION ALL SELECT ticker, date, 'suite_not_null', 'high' FROM daily_stock_summary WHERE high IS NULL
UNION ALL SELECT ticker, date, 'suite_not_null', 'low' FROM daily_stock_summary WHERE low IS NULL
UNION ALL SELECT ticker, date, 'suite_not_null', 'close' FROM daily_stock_summary WHERE close IS NULL
UNION ALL SELECT ticker, date, 'suite_not_null', 'volume' FROM daily_stock_summary WHERE volume IS NULL
UNION ALL SELECT ticker, date, 'suite_not_null', 'ticker' FROM daily_stock_summary WHERE ticker IS NULL
UNION ALL SELECT ticker, date, 'volume_min', 'volume' FROM daily_stock_summary WHERE volume < 0
UNION ALL SELECT ticker, date, 'return_bounds', 'daily_return_pct' FROM daily_stock_summary WHERE daily_return_pct < -50 OR daily_return_pct > 50
UNION ALL SELECT ticker, date, 'high_ge_low', 'high,low' FROM daily_stock_summary WHERE high < low
UNION ALL SELECT ticker, date, 'high_ge_close', 'high,close' FROM daily_stock_summary WHERE high < close
