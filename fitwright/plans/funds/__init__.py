"""Daily fund price bars: loading, statistics and volatility screening."""
