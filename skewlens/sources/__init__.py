"""Readers and writers for the playtime, region, feature and site tables."""
