SELECT id, ticker, requested_at FROM tracked_tickers
