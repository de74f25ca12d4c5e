"""Reading and writing data.

tables     readers for the Parquet tables of a tables folder
bar_files  vendor CSV files: line parsing, validation, audits and the CSV reader
catalog    publishing metric tables, registering and reading them, staging and checkpoints
"""
