"""Jobs for the stages of the churn pipeline. Each takes DataFrames and writes to a result store."""
