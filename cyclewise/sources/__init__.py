"""Readers for landed trips, the station snapshot and raw landing files."""
