"""The warehouse jobs.

Each job is a pure function from DataFrames to a DataFrame; the functions ending in
``_job`` take an export folder, seed a fresh warehouse where the job writes, run it
and return the rows it produced.
"""
