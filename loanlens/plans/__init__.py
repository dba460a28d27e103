"""The data jobs, one module per business area, each a function of DataFrames."""
