"""Composed plans: the model layer, ingest and publish jobs, and the
named jobs that read a data folder."""
