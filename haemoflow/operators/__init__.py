"""DataFrame-to-DataFrame operators of the blood bank.

Arguments named after tables are DataFrames with the declared schemas of
``haemoflow.sources.schemas``; every operator returns a DataFrame whose
columns are cast to their documented types.
"""
