"""Time series analytics: bars, risk, drawdowns, benchmarks, fundamentals and backtests."""
