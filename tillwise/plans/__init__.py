"""Whole jobs and named reports over a folder of raw tables.

``tillwise.plans.jobs`` holds one function per named report: each takes a
session and the folder of raw tables and returns a lazy DataFrame. The
multi-output jobs (ingestion, pricing, back-test, modelling) live in their own
modules and write their tables to an output folder.
"""
