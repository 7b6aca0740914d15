"""Named jobs: each reads the landed tables from a folder and returns one result table."""
