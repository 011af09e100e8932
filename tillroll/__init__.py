"""tillroll: turns raw spreadsheet invoice lines into checked sales figures
with Spark DataFrames."""

__version__ = "0.1.0"
