"""Approximate usage metrics from fixed-size sketches, for when exact queries are too expensive."""
