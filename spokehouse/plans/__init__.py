"""Lazy DataFrame definitions for each layer of the bike-share data, independent of storage."""
