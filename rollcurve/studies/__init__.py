"""Analyses built on the pipeline: term structure, roll behaviour, trends, market statistics and audits."""
