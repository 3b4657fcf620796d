"""DataFrame-to-DataFrame operators of the candle flow."""
