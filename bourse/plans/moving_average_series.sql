-- requires: ticker_performance
SELECT ticker, date, close, avg_close_7d, avg_close_30d FROM ticker_performance
