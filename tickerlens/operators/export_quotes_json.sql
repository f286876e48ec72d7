-- One folder per ticker (missing tickers share one), holding one line per bar.
SELECT nullif(ticker, '') AS ticker, count(*) AS records FROM quotes GROUP BY 1
