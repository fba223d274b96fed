"""Operators that turn a document corpus into training data.

Every operator maps DataFrames to DataFrames and names its id and text columns
as arguments. ``queries`` applies each one to a folder of tables.
"""
