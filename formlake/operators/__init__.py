"""Batch operators: functions from DataFrames to a DataFrame.

Stateless operators (the layer projections and the event contract) also accept
streaming DataFrames unchanged.
"""
