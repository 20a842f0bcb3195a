"""Analyses that transform DataFrames of invoice lines into result DataFrames."""
