"""DataFrame -> DataFrame building blocks: indicators, candles, scaling, scenarios."""
