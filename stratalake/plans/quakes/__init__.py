"""Seismic events: the star schema, its data marts and event-level reports."""
