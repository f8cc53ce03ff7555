"""End-to-end queries and jobs: each reads the raw line tables from a folder and
returns a DataFrame, writing files where the job calls for it."""
