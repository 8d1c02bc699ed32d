"""Inputs: the drop zone as tables or as a folder of CSV files."""
