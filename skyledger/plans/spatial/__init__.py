"""Spatial analyses of neighbouring stations and gridded data."""
