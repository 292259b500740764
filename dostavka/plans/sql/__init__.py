"""Reference SQL for the reports: each file states in plain SQL what the report of the same
name returns, over the raw tables registered as views under their own names. The V2 state
is derived inside each query, so a file runs on the V1 tables alone. Tests compare every
report with its file."""
