"""Readers of feed responses, raw zones and the live feed."""
