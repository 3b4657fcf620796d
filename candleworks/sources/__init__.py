"""Readers and writers for the tables of the candle flow."""
