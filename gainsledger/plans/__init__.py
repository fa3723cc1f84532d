"""Runs of the operators over a folder of withholding tables.

`gainsledger.plans.runs` holds one function per report or check, each taking
a Spark session and the folder holding the tables; `gainsledger.plans.jobs`
holds the jobs that write tables.
"""
